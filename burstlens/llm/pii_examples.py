"""Generate synthetic PII training examples for an unlabelled corpus.

Synthetic names, street addresses and credentials are inserted into corpus passages, along with the
cue phrases that usually precede them. The passages expose the tagger to the corpus's ordinary
vocabulary, and hard negatives teach it that capitals and digits alone do not indicate PII.
"""

from __future__ import annotations

import re
import string
from random import Random

from burstlens.llm.documents import WORD
from burstlens.llm.pii_patterns import Span

# Lower-case cue words in English, German, French and Spanish, grouped by category.
LEXICON = {
    "title": "mr mrs ms miss dr prof sir herr frau monsieur madame mme señor señora sr sra".split(),
    "given": """
        aisha alice ana andrew anna antonio barbara carlos carmen charles chen claire daniel david
        elena elizabeth emily emma fatima françois george hans isabel james jane jean jennifer john
        josé juan julia jürgen klaus laura linda lucas luis maria marie mary michael mohammed
        olivia patricia paul peter pierre priya richard robert sarah sophie susan thomas william
        """.split(),
    "street": "street st road rd avenue ave lane drive boulevard blvd court square".split(),
    "way": "rue calle avenida paseo plaza chemin".split(),
    "credential": """
        password passwd pwd passwort contraseña token secret api_key apikey access_token
        auth_token secret_key client_secret private_key
        """.split(),
}

NAME_CUES = (
    *(
        "Dear",
        "my name is",
        "Name:",
        "signed by",
        "written by",
        "please contact",
        "Regards,",
    ),
    *("Patient:", "Author:", "ich heiße", "mein Name ist", "je m'appelle", "me llamo"),
)
ADDRESS_CUES = (
    "",
    "lives at",
    "Address:",
    "ship to",
    "wohnt in",
    "habite au",
    "vive en",
)
NON_PII_PHRASES = (
    *(
        "New York",
        "United Nations",
        "General Public License,",
        "Apache License, Version 2.0.",
    ),
    *(
        "Creative Commons",
        "Terms and Conditions",
        "Privacy Policy",
        "All Rights Reserved",
    ),
    *(
        "on Monday 12 March 2021",
        "Chapter 7",
        "Table 12 Results",
        "Second World War",
        "in 1998",
    ),
    *(
        "the token was used",
        "a secret plan",
        "forgot the password again",
        "across the street",
    ),
    *(
        "size = 1024",
        'mode = "default"',
        "the name is long",
        "please contact us",
        "version 3.",
    ),
    *(
        "commit 9fceb02d0ae598e95dc970b74767f19372d61af8",
        "Dear customer,",
        "ISBN 9780306406157",
    ),
    *("https://www.example.org/docs/index.html", "someone@example.org"),
)
_NUMBER_FORMATS = (
    "99",
    "9999",
    "9.9",
    "+9 (999) 999-9999",
    "199.99.9.99",
    "9999999999999999",
)
_SYLLABLES = "ba ber chi dal do fer gan ha ka ko lin ma mo na ner ov ra ri sen ski ta ton".split()

PASSAGE_WORDS = 60

# Remove likely real PII from passages, since it would be labelled as non-PII during training.
_STRONG_CUES = "|".join(LEXICON["title"] + LEXICON["credential"])
_LIKELY_MENTION = re.compile(rf"\b({_STRONG_CUES})\b\S*(\s+\S+){{0,2}}", re.IGNORECASE)

# A list of (text, PII kind) segments. The kind is None for non-PII text.
type Phrase = list[tuple[str, str | None]]


def generate_annotated_example(
    source_text: str, random: Random
) -> tuple[str, list[Span]]:
    """Return a passage of ``source_text`` with synthetic phrases inserted, and its PII spans."""
    words = re.findall(WORD, _LIKELY_MENTION.sub("", source_text))
    words = words or random.choices(_SYLLABLES, k=PASSAGE_WORDS)
    start = random.randint(0, max(0, len(words) - PASSAGE_WORDS))
    phrases: list[Phrase] = [
        [(word, None)] for word in words[start : start + PASSAGE_WORDS]
    ]
    for generate, probability in (
        (_generate_name_phrases, 0.6),
        (_generate_address_phrases, 0.3),
        (_generate_credential_phrases, 0.3),
        (_generate_non_pii_phrases, 0.8),
    ):
        if random.random() < probability:
            for phrase in generate(random):
                phrases.insert(random.randint(0, len(phrases)), phrase)
    text, spans = "", []
    for phrase in phrases:
        for segment, kind in phrase:
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(segment)))
            text += segment
        text += " "
    return text, spans


def _generate_name_phrases(random: Random) -> list[Phrase]:
    """Generate one unambiguous name, plus surname repeats identifiable only through skip edges."""
    given_name = random.choice(LEXICON["given"]).title()
    surname = _random_proper_noun(random)
    title = random.choice(LEXICON["title"]).title() + random.choice((". ", " "))
    cue, name = random.choice(
        [
            (title, surname),
            (
                title,
                f"{random.choice((given_name, _random_proper_noun(random)))} {surname}",
            ),
            (
                f"{random.choice(NAME_CUES)} ",
                f"{_random_proper_noun(random)} {surname}",
            ),
            (f"{random.choice(NAME_CUES)} ", f"{given_name} {surname}"),
            ("", f"{given_name} {surname}"),
        ]
    )
    variants = random.sample(_noun_variants(surname), random.randint(0, 3))
    mentions = [(cue, name), *(("", variant) for variant in variants)]
    return [
        [(prefix, None), (text, "name"), _random_punctuation(random)]
        for prefix, text in mentions
    ]


def _generate_address_phrases(random: Random) -> list[Phrase]:
    number = random.randint(1, 10 ** random.randint(1, 4))
    name = _random_proper_noun(random)
    address = random.choice(
        [
            f"{number} {name} {random.choice(LEXICON['street']).title()}",
            f"{number} {name} {random.choice(LEXICON['street']).title()}",
            f"{number} {random.choice(LEXICON['way'])} {name}",
            f"{random.choice(LEXICON['way']).title()} {name} {number}",
        ]
    )
    return [
        [
            (f"{random.choice(ADDRESS_CUES)} ", None),
            (address, "address"),
            _random_punctuation(random),
        ]
    ]


def _generate_credential_phrases(random: Random) -> list[Phrase]:
    key = random.choice((str.lower, str.upper, str.title))(
        random.choice(LEXICON["credential"])
    )
    alphabet = random.choice(
        ("0123456789abcdef", string.ascii_letters + string.digits * 2)
    )
    value = "".join(
        random.choices(alphabet, k=random.choice((8, 12, 16, 24, 32, 40, 64)))
    )
    quote = random.choice(('"', "'", ""))
    prefix = key + random.choice((" = ", ": ")) + quote
    return [[(prefix, None), (value, "secret"), (quote, None)]]


def _generate_non_pii_phrases(random: Random) -> list[Phrase]:
    entity = " ".join(_random_proper_noun(random) for _ in range(random.randint(1, 2)))
    negative_cue = random.choice(random.choice(list(LEXICON.values())))
    negative_cue = random.choice((negative_cue, negative_cue.title()))
    number = re.sub(
        "9", lambda _: random.choice(string.digits), random.choice(_NUMBER_FORMATS)
    )
    variants = random.sample(_noun_variants(entity), random.choice((0, 1, 1, 1, 2, 4)))
    texts = [
        random.choice(NON_PII_PHRASES),
        negative_cue,
        f"{number} {random.choice(('', entity))}",
        *variants,
    ]
    return [[(text, None), _random_punctuation(random)] for text in texts]


def _noun_variants(noun: str) -> tuple[str, ...]:
    return noun, noun, noun, noun.upper(), f"{noun}'s"


def _random_proper_noun(random: Random) -> str:
    return "".join(random.choices(_SYLLABLES, k=random.randint(2, 4))).title()


def _random_punctuation(random: Random) -> tuple[str, None]:
    return random.choice(("", "", ",", ".")), None

"""CLI for the corpus operators. Each command reads Parquet tables and writes to a new folder."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstlens.llm import token_counts
from burstlens.llm.jaccard import Similarity, drop_near_duplicates, jaccard_join
from burstlens.llm.language_model import LanguageModel, ModelSettings
from burstlens.llm.mixing import Recipe, draw_mix, mix_sources
from burstlens.llm.neighbours import Curves, nearest_neighbours
from burstlens.llm.packing import Packing, assemble_sequences, pack_documents
from burstlens.llm.pii import Tagger, find_personal_data, redact_personal_data
from burstlens.llm.quality import drop_low_quality, judge_quality
from burstlens.llm.token_files import write_token_files
from burstlens.llm.urls import VERDICTS, apply_url_rules
from burstlens.session import build_session, create_literal_df, temporary_work

type Command = Callable[[DataFrame, Namespace], None]


def source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def _option_with_default(default: float, help_text: str) -> dict:
    return {
        "type": type(default),
        "default": default,
        "help": f"{help_text} (default: {default})",
    }


_REQUIRED_PATH_OPTION = {"required": True, "metavar": "PATH"}
_OPTIONS = {
    "--report": {
        "action": "store_true",
        "help": "write the findings instead of acting on them",
    },
    "--threshold": _option_with_default(
        Similarity.threshold, "the least Jaccard similarity of near copies"
    ),
    "--shingle-words": _option_with_default(
        Similarity.shingle_words, "the words in a shingle"
    ),
    "--queries": {
        "default": "true",
        "metavar": "SQL",
        "help": "which rows ask, if not all",
    },
    "--top": _option_with_default(20, "how many neighbours each query gets"),
    "--recall": _option_with_default(
        Curves.recall, "the share of the true neighbours to aim for"
    ),
    "--tokenizer": {**_REQUIRED_PATH_OPTION, "help": "the tokenizer's file"},
    "--end-id": {
        "required": True,
        "type": int,
        "help": "the id that ends a document, and pads",
    },
    "--annotated": {
        "metavar": "PATH",
        "help": "a table of texts and their spans to learn from",
    },
    "--weights": {
        "required": True,
        "nargs": "+",
        "type": source_weight,
        "metavar": "SOURCE=N",
    },
    "--share": _option_with_default(
        Recipe.share, "the mix's words as a multiple of the corpus's"
    ),
    "--max-epochs": _option_with_default(
        Recipe.max_epochs, "how often a source may be repeated"
    ),
    "--seed": _option_with_default(Recipe.seed, "the seed of the draw"),
    "--rules": {
        **_REQUIRED_PATH_OPTION,
        "help": "CSV with the headings verdict, host and path",
    },
    "--default": {
        "choices": VERDICTS,
        "default": "allow",
        "help": "the verdict without a rule",
    },
    "--tiers": {
        "nargs": "+",
        "type": int,
        "default": Packing.tiers,
        "help": "context sizes",
    },
    "--step-tokens": _option_with_default(
        Packing.step_tokens, "the tokens in a training step"
    ),
    "--order": _option_with_default(ModelSettings.order, "the words in an n-gram"),
    "--model": {**_REQUIRED_PATH_OPTION, "help": "a folder written by train-model"},
}


def filter_quality(docs: DataFrame, args: Namespace) -> None:
    """Keep the documents that pass the quality rules."""
    operator = judge_quality if args.report else drop_low_quality
    operator(docs).write.parquet(args.out)


def deduplicate(docs: DataFrame, args: Namespace) -> None:
    """Keep one document of each class of near copies."""
    operator = jaccard_join if args.report else drop_near_duplicates
    operator(docs, Similarity(args.shingle_words, args.threshold)).write.parquet(
        args.out
    )


def neighbours(vectors: DataFrame, args: Namespace) -> None:
    """List each query's nearest embeddings by inner product."""
    matches = nearest_neighbours(
        vectors, F.expr(args.queries), args.top, Curves(recall=args.recall)
    )
    matches.write.parquet(args.out)


def count_tokens(docs: DataFrame, args: Namespace) -> None:
    """Count each document's bytes and tokens."""
    token_counts.count_tokens(docs, args.tokenizer).write.parquet(args.out)


def redact(docs: DataFrame, args: Namespace) -> None:
    """Replace personal data by marks."""
    tagger = None
    if args.annotated:
        tagger = Tagger.from_annotated(docs.sparkSession.read.parquet(args.annotated))
    if args.report:
        find_personal_data(docs, tagger).write.parquet(args.out)
    else:
        redact_personal_data(docs, tagger, length_column="n_chars").write.parquet(
            args.out
        )


def mix(docs: DataFrame, args: Namespace) -> None:
    """Repeat and sample the documents so that their sources have the given weights."""
    weights = create_literal_df(
        docs.sparkSession, {"source": "string", "weight": "double"}, args.weights
    )
    settings = Recipe(args.share, args.max_epochs, seed=args.seed)
    operator = draw_mix if args.report else mix_sources
    operator(docs, weights, settings).write.parquet(args.out)


def judge_pages(pages: DataFrame, args: Namespace) -> None:
    """Allow or block each page by the longest rule that fits its URL."""
    rules = pages.sparkSession.read.csv(args.rules, header=True)
    apply_url_rules(pages, rules, args.default).write.parquet(args.out)


def tokenize(docs: DataFrame, args: Namespace) -> None:
    """Write the documents as flat files of token ids, for a trainer to memory-map."""
    token_files = write_token_files(docs, args.out, args.tokenizer, args.end_id)
    print(
        f"{len(token_files)} documents, {sum(shard.n_tokens for shard in token_files.shards)} ids"
    )


def pack(docs: DataFrame, args: Namespace) -> None:
    """Pack the documents into padded training sequences of several context sizes."""
    settings = Packing(tuple(args.tiers), args.step_tokens)
    chunks = pack_documents(docs, args.tokenizer, args.end_id, settings)
    result = (
        chunks.drop("ids") if args.report else assemble_sequences(chunks, args.end_id)
    )
    result.write.parquet(args.out)


def train_model(docs: DataFrame, args: Namespace) -> None:
    """Train an n-gram language model on the documents."""
    model = LanguageModel.train(docs, args.out, ModelSettings(order=args.order))
    print(f"{model.unigrams.total} tokens, {model.unigrams.distinct} of them different")


def score(docs: DataFrame, args: Namespace) -> None:
    """Give each document its log probability under a trained language model."""
    LanguageModel.load(docs.sparkSession, args.model).score(docs).write.parquet(
        args.out
    )


_COMMANDS: dict[Command, str] = {
    filter_quality: "--report",
    deduplicate: "--threshold --shingle-words --report",
    neighbours: "--queries --top --recall",
    count_tokens: "--tokenizer",
    redact: "--annotated --report",
    mix: "--weights --share --max-epochs --seed --report",
    judge_pages: "--rules --default",
    tokenize: "--tokenizer --end-id",
    pack: "--tokenizer --end-id --tiers --step-tokens --report",
    train_model: "--order",
    score: "--model",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    parser = ArgumentParser(
        prog="burstlens.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "tables", nargs="+", metavar="TABLE", help="Parquet to read"
        )
        subparser.add_argument(
            "--out", **_REQUIRED_PATH_OPTION, help="a new folder to write"
        )
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_work(spark):
        args.command(spark.read.parquet(*args.tables), args)

"""Gap-filled time series for selected pages, at any bin width."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstlens.config import Bins, Period
from burstlens.functions.time import HOUR, MICROSECOND, to_micros
from burstlens.operators import activity, series
from burstlens.operators.activity import PAGE_MEASURES
from burstlens.operators.keyed import join_lookup, apply_bloom_filter
from burstlens.operators.revisions import filter_titled_in_period

SITE_MEASURES = ("num_pages", "page_ent", "rev_vol")


@dataclass(frozen=True)
class Panel:
    """Time bins of ``width`` aligned to a period's start. The last bin may extend past its end."""

    period: Period
    width: timedelta = HOUR

    @property
    def bins(self) -> Bins:
        return Bins(self.width, self.period.start)

    @property
    def grid(self) -> series.Grid:
        num_bins = math.ceil((self.period.end - self.period.start) / self.width)
        return series.Grid(("page_title",), num_bins)

    @property
    def step_start(self) -> Column:
        """The start timestamp of the bin at index ``step``."""
        origin_micros = to_micros(self.period.start)
        width_micros = self.width // MICROSECOND
        return F.expr(f"timestamp_micros({origin_micros}L + step * {width_micros}L)")

    def page_series(
        self, revisions: DataFrame, pages: DataFrame, padding: int | None = None
    ) -> DataFrame:
        """Return page measures at every ``step`` for the ``pages`` edited by a known editor.

        Other pages are prefiltered before any shuffle. See ``series.fill_gaps`` for ``padding``.
        """
        titles_df = pages.select("page_title")
        prefiltered_df = apply_bloom_filter(
            filter_titled_in_period(revisions, self.period), titles_df, ["page_title"]
        )
        stats_df = activity.page_stats(prefiltered_df, bins=self.bins).withColumn(
            "step", self.bins.number()
        )
        matched_df = stats_df.join(titles_df.distinct(), "page_title", "left_semi")
        return series.fill_gaps(matched_df, self.grid, PAGE_MEASURES, padding)

    def with_site(self, revisions: DataFrame, pages: DataFrame) -> DataFrame:
        """Return the page series joined with site-wide measures for every ``bin_start``."""
        site_df = activity.site_stats(
            filter_titled_in_period(revisions, self.period), bins=self.bins
        )
        site_df = site_df.select(self.bins.number().alias("step"), *SITE_MEASURES)
        joined_df = join_lookup(
            self.page_series(revisions, pages),
            site_df,
            ["step"],
            "left",
            self.grid.length,
        )
        return joined_df.fillna(0, SITE_MEASURES).select(
            self.step_start.alias("bin_start"),
            "page_title",
            *PAGE_MEASURES,
            *SITE_MEASURES,
        )

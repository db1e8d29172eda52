"""Detect review bombing: days that exceed a game's baseline in both volume and negative rate.

Reviews are aggregated to one row per game and day before any window is applied, so window
partitions are bounded by the number of days, regardless of how many reviews a game has.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewsurge.functions.columns import inline_rows
from reviewsurge.functions.numeric import rounded_sort_key, exceeds
from reviewsurge.functions.times import utc_day, utc_month
from reviewsurge.operators.joins import join_skewed
from reviewsurge.operators.ranking import with_position
from reviewsurge.schema import REVIEW_ID

GAME_DAY = ("game", "day")
DAY_COUNTS = ("n_reviews", "n_negative")
DAY_SCORES = ("volume_z", "neg_rate_gap")

# The raw columns that daily counts depend on.
ACTIVITY_COLUMNS = ("game", "timestamp_created", "voted_up")

# A timeline shows scores only for games with at least this many active days.
MIN_TIMELINE_DAYS = 6

AFTERMATH_DAYS = 14

# Sensitivity analysis thresholds: volume z-scores and negative rate gaps in percentage points.
Z_LIMITS = (2, 3, 4, 5)
GAP_POINTS = (10, 20, 30, 45)


@dataclass(frozen=True)
class BombingRule:
    """Volume z-score and negative rate gap thresholds that a bombing day must exceed."""

    volume_z: float = 3.0
    neg_rate_gap: float = 0.20

    def is_spike(self) -> Column:
        """Check the volume threshold only, which launches and sales also exceed."""
        return exceeds("volume_z", self.volume_z)

    def is_bombing(self) -> Column:
        """Check both thresholds. A day with a null volume z-score is not flagged."""
        return self.is_spike() & exceeds("neg_rate_gap", self.neg_rate_gap)


DEFAULT_RULE = BombingRule()


def with_day(reviews: DataFrame) -> DataFrame:
    """Add the UTC ``day``, dropping reviews with a null game or creation time."""
    valid_reviews = reviews.filter(
        F.col("game").isNotNull() & F.col("created_at").isNotNull()
    )
    return valid_reviews.withColumn("day", utc_day("created_at"))


def activity(
    reviews: DataFrame, by: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_reviews``, ``n_negative`` and extra aggregates. A null vote is not negative."""
    return reviews.groupBy(*by).agg(
        F.count("*").alias("n_reviews"),
        F.count_if(F.col("voted_up") == 0).alias("n_negative"),
        *extra_aggs,
    )


def daily_activity(reviews: DataFrame) -> DataFrame:
    """Aggregate activity per game and UTC day, omitting empty days, null games and null times."""
    return activity(with_day(reviews), GAME_DAY)


def monthly_activity(reviews: DataFrame) -> DataFrame:
    """Aggregate activity per game and UTC month. Null games and months form their own groups."""
    return activity(reviews, ["game", utc_month("created_at").alias("month")])


def merge_daily_counts(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Sum ``n_reviews`` and ``n_negative`` across two tables, per game and day."""
    columns = [*GAME_DAY, *DAY_COUNTS]
    combined = existing.select(*columns).union(changes.select(*columns))
    return combined.groupBy(*GAME_DAY).agg(
        *(F.sum(name).alias(name) for name in DAY_COUNTS)
    )


def _neg_rate() -> Column:
    return F.col("n_negative") / F.col("n_reviews")


def _baseline_aggregates() -> dict[str, Column]:
    return {
        "n_days": F.count("*"),
        "mean_reviews": F.avg("n_reviews"),
        "std_reviews": F.stddev_samp("n_reviews"),
        "mean_neg_rate": F.avg(_neg_rate()),
    }


def game_baselines(daily: DataFrame) -> DataFrame:
    """Compute each game's volume mean and stddev, and mean negative rate, over its active days.

    Daily rates are weighted equally, so a high-volume day cannot mask itself by skewing the mean.
    """
    return daily.groupBy("game").agg(
        *(expr.alias(name) for name, expr in _baseline_aggregates().items())
    )


def compare_with_baseline(days: DataFrame) -> DataFrame:
    """Add ``volume_z``, ``neg_rate`` and ``neg_rate_gap`` to counts that have baseline columns."""
    return days.withColumns(
        {
            "volume_z": F.try_divide(
                F.col("n_reviews") - F.col("mean_reviews"), "std_reviews"
            ),
            "neg_rate": _neg_rate(),
            "neg_rate_gap": _neg_rate() - F.col("mean_neg_rate"),
        }
    )


def score_days(daily: DataFrame) -> DataFrame:
    """Score each day against all active days of its game, including itself and later days."""
    game_window = Window.partitionBy("game")
    baseline = {
        name: expr.over(game_window) for name, expr in _baseline_aggregates().items()
    }
    return compare_with_baseline(daily.withColumns(baseline))


def label_days(daily: DataFrame, rule: BombingRule = DEFAULT_RULE) -> DataFrame:
    """Add ``volume_z``, ``neg_rate_gap`` and ``label`` (1 for a bombing day, otherwise 0)."""
    label = rule.is_bombing().cast("int").alias("label")
    return score_days(daily).select(*daily.columns, *DAY_SCORES, label)


def bombing_days(days: DataFrame) -> DataFrame:
    """Return the days labeled as review bombing."""
    return days.filter(F.col("label") == 1)


def timelines(daily: DataFrame, rule: BombingRule = DEFAULT_RULE) -> DataFrame:
    """Add ``volume_z`` and ``is_spike`` to daily activity for plotting."""
    has_history = F.col("n_days") >= MIN_TIMELINE_DAYS
    return (
        score_days(daily)
        .select(
            *daily.columns, F.when(has_history, F.col("volume_z")).alias("volume_z")
        )
        .withColumn("is_spike", rule.is_spike())
    )


def volume_spikes(daily: DataFrame, rule: BombingRule = DEFAULT_RULE) -> DataFrame:
    """Return the scored days that exceed the volume threshold, regardless of negative rate."""
    spikes = score_days(daily).filter(rule.is_spike())
    return spikes.select(
        *daily.columns, "volume_z", "neg_rate", "mean_neg_rate", "neg_rate_gap"
    )


def rank_spikes(daily: DataFrame, rule: BombingRule = DEFAULT_RULE) -> DataFrame:
    """Rank spikes in ``position`` by descending ``neg_rate_gap``; launches and sales come last."""
    order_by = [rounded_sort_key("neg_rate_gap").desc(), *GAME_DAY]
    return with_position(volume_spikes(daily, rule), order_by)


def _sum_if(column: str, condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col(column))))


def label_summary(days: DataFrame, rule: BombingRule = DEFAULT_RULE) -> DataFrame:
    """Return one row with counts of active, spike and bombing days, and of reviews per label."""
    is_bombing = F.col("label") == 1
    return days.agg(
        F.count("*").alias("n_days"),
        F.count_if(rule.is_spike()).alias("n_spike_days"),
        F.count_if(is_bombing).alias("n_bombing_days"),
        _sum_if("n_reviews", is_bombing).alias("n_label_1"),
        _sum_if("n_reviews", ~is_bombing).alias("n_label_0"),
    )


def _join_on_day(
    reviews: DataFrame, lookup: DataFrame, days: DataFrame, how: str
) -> DataFrame:
    key_sizes = days.select(*GAME_DAY, F.col("n_reviews").alias("size"))
    return join_skewed(
        reviews, lookup, GAME_DAY, key_sizes=key_sizes, salt_by=REVIEW_ID, how=how
    )


def attach_labels(reviews: DataFrame, days: DataFrame) -> DataFrame:
    """Join the daily ``label`` onto all reviews, including positive ones, by game and ``day``.

    Only the few bombing days are joined. ``days`` is read repeatedly and should be materialized.
    """
    lookup = bombing_days(days).select(*GAME_DAY, "label")
    return _join_on_day(reviews, lookup, days, "left").fillna({"label": 0})


def attach_day_columns(
    reviews: DataFrame, days: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join daily ``columns`` onto reviews by game and ``day``. ``days`` should be materialized."""
    return _join_on_day(reviews, days.select(*GAME_DAY, *columns), days, "inner")


def _aggregate_by_episode(days: DataFrame, *aggregates: Column) -> DataFrame:
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    episode_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy("game").orderBy("day")
    )
    return (
        bombing_days(days)
        .withColumn("run", episode_id)
        .groupBy("game", "run")
        .agg(
            F.min("day").alias("first_day"), F.max("day").alias("last_day"), *aggregates
        )
        .drop("run")
    )


def bombing_episodes(days: DataFrame) -> DataFrame:
    """Return totals and the peak day for each run of consecutive bombing days of a game."""
    peak = F.min(F.struct(-F.col("n_reviews"), "day", "volume_z"))
    return _aggregate_by_episode(
        days,
        F.count("*").cast("int").alias("n_days"),
        F.sum("n_reviews").alias("n_reviews"),
        F.sum("n_negative").alias("n_negative"),
        peak["day"].alias("peak_day"),
        peak["volume_z"].alias("peak_z"),
    )


def bombing_aftermath(days: DataFrame, span: int = AFTERMATH_DAYS) -> DataFrame:
    """Compute the pooled negative rate during each episode and the ``span`` days before and after.

    A rate that recovers indicates a temporary protest. It is null for a period without reviews.
    """
    date_window = Window.partitionBy("game").orderBy(F.unix_date("day"))

    def neg_rate_between(start_offset: int, end_offset: int) -> Column:
        range_window = date_window.rangeBetween(start_offset, end_offset)
        return F.sum("n_negative").over(range_window) / F.sum("n_reviews").over(
            range_window
        )

    return _aggregate_by_episode(
        days.withColumns(
            {"before": neg_rate_between(-span, -1), "after": neg_rate_between(1, span)}
        ),
        F.min_by("before", "day").alias("neg_rate_before"),
        (F.sum("n_negative") / F.sum("n_reviews")).alias("neg_rate_during"),
        F.max_by("after", "day").alias("neg_rate_after"),
    )


def bombing_impact(days: DataFrame) -> DataFrame:
    """Compute each bombed game's pooled negative rate with and without its bombing days."""
    is_bombing = F.col("label") == 1
    neg_rate_outside = F.try_divide(
        _sum_if("n_negative", ~is_bombing), _sum_if("n_reviews", ~is_bombing)
    )
    return (
        days.groupBy("game")
        .agg(
            F.count_if(is_bombing).alias("n_bombing_days"),
            F.sum("n_reviews").alias("n_reviews"),
            _sum_if("n_reviews", is_bombing).alias("n_bombed_reviews"),
            (F.sum("n_negative") / F.sum("n_reviews")).alias("neg_rate"),
            neg_rate_outside.alias("neg_rate_outside"),
        )
        .filter(F.col("n_bombing_days") > 0)
    )


def count_repeat_negative_reviewers(labeled: DataFrame) -> DataFrame:
    """Count authors and their negative bombing-day reviews by the number of games targeted.

    Reviews are pre-aggregated per author and game, so no task receives all of an author's reviews.
    """
    negative_reviews = labeled.filter((F.col("label") == 1) & (F.col("voted_up") == 0))
    by_game_count = (
        negative_reviews.dropna(subset="author_steamid")
        .groupBy("author_steamid", "game")
        .count()
        .groupBy("author_steamid")
        .agg(F.count("*").alias("n_games"), F.sum("count").alias("n_protests"))
        .groupBy("n_games")
        .agg(F.count("*").alias("n_authors"), F.sum("n_protests").alias("n_protests"))
    )
    n_repeat_authors = F.sum(
        F.when(F.col("n_games") > 1, F.col("n_authors")).otherwise(0)
    )
    return by_game_count.withColumn(
        "n_repeat_authors", n_repeat_authors.over(Window.partitionBy())
    )


def threshold_sensitivity(
    daily: DataFrame,
    z_limits: Sequence[int] = Z_LIMITS,
    gap_points: Sequence[int] = GAP_POINTS,
) -> DataFrame:
    """Count the days, games and reviews that the rule would flag under each pair of thresholds."""
    grid = inline_rows(
        {"z_limit": z, "gap_points": gap} for z, gap in product(z_limits, gap_points)
    )
    loosest_rule = BombingRule(min(z_limits), min(gap_points) / 100)
    is_flagged = exceeds(F.col("volume_z") - F.col("z_limit"), 0) & exceeds(
        F.col("neg_rate_gap") - F.col("gap_points") / 100, 0
    )
    flagged = (
        score_days(daily)
        .filter(loosest_rule.is_bombing())
        .select("*", grid)
        .filter(is_flagged)
    )
    all_thresholds = daily.sparkSession.range(1, numPartitions=1).select(grid)
    return (
        flagged.unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("z_limit", "gap_points")
        .agg(
            F.count("day").alias("n_days"),
            F.count_distinct("game").alias("n_games"),
            F.zeroifnull(F.sum("n_reviews")).alias("n_reviews"),
        )
    )

"""Squad analytics over the cleaned player rows: club, position, nationality
and age summaries, rankings and per-group best players.

Per-group picks use aggregates (``min_by``) or a window with a literal row
limit, which Spark applies map-side before the shuffle, so a club holding a
large share of all rows is cut down before it reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.dates import parse_join_date
from touchline.functions.money import money_euros_exact, money_magnitude_exact
from touchline.operators.cleaning import cleaned_players
from touchline.operators.profiles import attribute_means, rank_attributes
from touchline.operators.ranking import best_row_per_group, competition_ranks
from touchline.operators.seasons import squads_after_contracts
from touchline.schema import SKILLS
from touchline.sources.tables import read_players


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_players(read_players(spark, data_dir))


def club_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per club: distinct players, summed value and wage magnitudes (unit
    ignored), and a competition rank for each (null totals last)."""
    totals = _cleaned(spark, data_dir).groupBy("club").agg(
        F.count_distinct("player_id").alias("head_count"),
        F.sum(money_magnitude_exact("value")).cast("double").alias("total_value"),
        F.sum(money_magnitude_exact("wage")).cast("double").alias("total_wage"),
    )
    ranked = competition_ranks(
        totals,
        ["club"],
        {"head_count": "head_count_rank", "total_value": "value_rank", "total_wage": "wage_rank"},
    )
    return ranked.select(
        "club", "head_count", "total_value", "total_wage", "head_count_rank", "value_rank", "wage_rank"
    )


def position_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per position code: distinct players and mean wage magnitude, ranked."""
    totals = _cleaned(spark, data_dir).groupBy("position").agg(
        F.count_distinct("player_id").alias("head_count"),
        F.avg(money_magnitude_exact("wage")).cast("double").alias("avg_wage"),
    )
    ranked = competition_ranks(totals, ["position"], {"head_count": "head_count_rank", "avg_wage": "wage_rank"})
    return ranked.select("position", "head_count", "avg_wage", "head_count_rank", "wage_rank")


def nationality_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per nationality: distinct players and mean rating, ranked."""
    totals = (
        _cleaned(spark, data_dir)
        .where(F.col("nationality").isNotNull())
        .groupBy("nationality")
        .agg(F.count_distinct("player_id").alias("players"), F.avg("overall").alias("mean_overall"))
    )
    ranked = competition_ranks(totals, ["nationality"], {"players": "players_rank", "mean_overall": "overall_rank"})
    return ranked.select("nationality", "players", "mean_overall", "players_rank", "overall_rank")


def age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per age: distinct players, mean rating and mean wage in euros."""
    return (
        _cleaned(spark, data_dir)
        .where(F.col("age").isNotNull())
        .groupBy("age")
        .agg(
            F.count_distinct("player_id").alias("players"),
            F.avg("overall").alias("mean_overall"),
            F.avg(money_euros_exact("wage")).cast("double").alias("mean_wage"),
        )
    )


def best_player_per_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest-rated row of every club; ties to the smallest id, then name."""
    return best_row_per_group(
        _cleaned(spark, data_dir),
        ["club"],
        [-F.col("overall"), F.col("player_id"), F.col("name")],
        ["player_id", "name", "overall"],
    )


def highest_rated_player_per_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest-rated row of every position code; ties to the smallest id."""
    return best_row_per_group(
        _cleaned(spark, data_dir),
        ["position"],
        [-F.col("overall"), F.col("player_id")],
        ["player_id", "overall"],
    )


def club_financial_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per club: distinct players, squad value and wage bill in euros, mean
    rating and value per unit of wage."""
    totals = _cleaned(spark, data_dir).groupBy("club").agg(
        F.count_distinct("player_id").alias("head_count"),
        F.sum(money_euros_exact("value")).alias("_value"),
        F.sum(money_euros_exact("wage")).alias("_wage"),
        F.avg("overall").alias("mean_overall"),
    )
    return totals.select(
        "club",
        "head_count",
        F.col("_value").cast("double").alias("squad_value"),
        F.col("_wage").cast("double").alias("wage_bill"),
        "mean_overall",
        F.when(
            F.col("_wage") != 0, F.col("_value").cast("double") / F.col("_wage").cast("double")
        ).alias("value_per_wage"),
    )


def club_squad_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per club: rows, distinct players, mean age and rating, share of
    left-footed rows and distinct goalkeepers."""
    foot = F.col("preferred_foot")
    return _cleaned(spark, data_dir).groupBy("club").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("player_id").alias("players"),
        F.avg("age").alias("mean_age"),
        F.avg("overall").alias("mean_overall"),
        F.when(F.count(foot) > 0, F.count(F.when(foot == F.lit("Left"), 1)) / F.count(foot)).alias("left_share"),
        F.count_distinct(F.when(F.col("position") == F.lit("GK"), F.col("player_id"))).alias("goalkeepers"),
    )


def club_nationality_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per club: distinct nationalities and the one held by most distinct
    players (ties to the smaller name)."""
    cleaned = _cleaned(spark, data_dir)
    per_nation = (
        cleaned.where(F.col("nationality").isNotNull())
        .groupBy("club", "nationality")
        .agg(F.count_distinct("player_id").alias("n"))
    )
    top = per_nation.groupBy("club").agg(
        F.count(F.lit(1)).alias("nationalities"),
        F.min_by(F.struct("nationality", "n"), F.struct(-F.col("n"), F.col("nationality"))).alias("_top"),
    )
    clubs = cleaned.select("club").distinct()
    return clubs.join(top, "club", "left").select(
        "club",
        F.coalesce(F.col("nationalities"), F.lit(0)).cast("bigint").alias("nationalities"),
        F.col("_top.nationality").alias("top_nationality"),
        F.col("_top.n").alias("top_players"),
    )


def joined_year_signings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct players each club signed per calendar year of join date."""
    dated = _cleaned(spark, data_dir).withColumn("_d", parse_join_date("joined")).where(F.col("_d").isNotNull())
    return dated.groupBy("club", F.year("_d").alias("year")).agg(
        F.count_distinct("player_id").alias("signings")
    )


def longest_serving_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per club, the earliest join date and the smallest id holding it."""
    dated = _cleaned(spark, data_dir).withColumn("joined_date", parse_join_date("joined")).where(
        F.col("joined_date").isNotNull()
    )
    return best_row_per_group(
        dated, ["club"], [F.col("joined_date"), F.col("player_id")], ["player_id", "joined_date"]
    )


def top_valued_players_per_club(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most valuable players of every club (value in euros, a player's
    best row in the club), ties to the smaller id."""
    values = _player_values(_cleaned(spark, data_dir))
    w = Window.partitionBy("club").orderBy(F.col("_v").desc(), F.col("player_id").asc())
    return (
        values.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k))
        .select("club", F.col("rank").cast("int").alias("rank"), "player_id", F.col("_v").cast("double").alias("value_euros"))
    )


def _player_values(cleaned: DataFrame) -> DataFrame:
    """Per club and player, the highest unit-aware value among its rows."""
    return (
        cleaned.select("club", "player_id", money_euros_exact("value").alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy("club", "player_id")
        .agg(F.max("_v").alias("_v"))
    )


def club_value_concentration(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Share of each club's squad value held by its k most valuable players.

    A player's value in a club is its highest unit-aware value there; the
    squad value sums those over the club's valued players. The top k come
    from a row-limited window that Spark cuts map-side, so a very large club
    sends only k rows per partition through the shuffle."""
    values = _player_values(_cleaned(spark, data_dir))
    w = Window.partitionBy("club").orderBy(F.col("_v").desc(), F.col("player_id").asc())
    top = (
        values.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= F.lit(k))
        .groupBy("club")
        .agg(F.sum("_v").alias("_top"))
    )
    totals = values.groupBy("club").agg(F.count(F.lit(1)).alias("valued_players"), F.sum("_v").alias("_all"))
    return totals.join(top, "club").select(
        "club",
        "valued_players",
        F.col("_all").cast("double").alias("squad_value_euros"),
        F.col("_top").cast("double").alias("top_value_euros"),
        F.when(F.col("_all") > 0, F.col("_top").cast("double") / F.col("_all").cast("double")).alias("top_share"),
    )


def position_wage_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each position is paid beyond its players' ratings: every
    cleaned row with a unit-aware wage is compared with the mean wage of all
    cleaned rows of the same overall rating; per position, the mean of those
    ratios (1.0 means paid like any player of the same rating).

    The per-rating means come from a small aggregate (one row per rating
    value) joined back to the rows."""
    wages = _cleaned(spark, data_dir).select(
        "position", "overall", money_euros_exact("wage").cast("double").alias("_w")
    ).where(F.col("_w").isNotNull())
    by_rating = wages.groupBy("overall").agg(F.avg("_w").alias("_rating_mean"))
    return (
        wages.join(by_rating, "overall")
        .where(F.col("_rating_mean") > 0)
        .groupBy("position")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("_w").alias("mean_wage"),
            F.avg(F.col("_w") / F.col("_rating_mean")).alias("wage_premium"),
        )
    )


def club_age_value_curve(spark: SparkSession, data_dir: str, band_years: int = 5) -> DataFrame:
    """Per club and age band (``band_years`` wide, named by its first age):
    distinct players and the mean unit-aware value in euros of the band's
    rows (null when no value converts). Rows without an age are left out."""
    rows = _cleaned(spark, data_dir).where(F.col("age").isNotNull())
    band = (F.floor(F.col("age") / F.lit(band_years)) * F.lit(band_years)).cast("int")
    return rows.groupBy("club", band.alias("age_band")).agg(
        F.count_distinct("player_id").alias("players"),
        F.avg(money_euros_exact("value")).cast("double").alias("mean_value_euros"),
    )


def overall_percentile_in_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned row's share of rows of its position with a strictly lower
    rating (divided by the position's rows minus one; 0 for a lone row).

    The cumulative counts are computed on the (position, overall) histogram,
    which holds one row per rating value, then joined back to the rows; no
    window ever sorts a whole position.
    """
    cleaned = _cleaned(spark, data_dir)
    hist = cleaned.groupBy("position", "overall").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("position").orderBy("overall")
    cum = hist.select(
        "position",
        "overall",
        F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_below"),
        F.sum("_n").over(Window.partitionBy("position")).alias("_rows"),
    ).select(
        "position",
        "overall",
        F.when(F.col("_rows") > 1, F.col("_below") / (F.col("_rows") - 1)).otherwise(F.lit(0.0)).alias("percentile"),
    )
    return cleaned.select("player_id", "position", "overall").join(cum, ["position", "overall"]).select(
        "player_id", "position", "overall", "percentile"
    )


def position_attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every skill per position, ranked within the position."""
    means = attribute_means(_cleaned(spark, data_dir), SKILLS, ["position"])
    return rank_attributes(means, ["position"]).select("position", "attribute", "mean", "rank")


def approx_distinct_players_per_club(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Distinct players per club from mergeable HyperLogLog sketches
    (Apache DataSketches, 2^``lg_config_k`` buckets once a sketch is large).

    Sketches merge map-side, so no club's ids are gathered in one place.
    Small clubs keep a compact list of hashed ids, which is near exact and
    costs memory in proportion to the club; only large clubs switch to the
    fixed-size estimator (relative error about 1.04 / 2^(lg_config_k/2)).
    """
    return _cleaned(spark, data_dir).groupBy("club").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("player_id", lg_config_k)).alias("approx_players")
    )


def approx_wage_quantiles_by_position(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of wages in euros per position,
    from mergeable quantile summaries (rank error about n / ``accuracy``)."""
    wages = _cleaned(spark, data_dir).select("position", money_euros_exact("wage").cast("double").alias("_w"))
    return (
        wages.where(F.col("_w").isNotNull())
        .groupBy("position")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("_w", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("position", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def squads_after_contracts_end(spark: SparkSession, data_dir: str, year: int = 2027) -> DataFrame:
    """Each club's squad now and after the contracts and loans up to ``year`` have ended."""
    return squads_after_contracts(_cleaned(spark, data_dir), year)

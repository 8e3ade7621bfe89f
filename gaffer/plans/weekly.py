"""The weekly run: forecast the coming gameweek and advise every manager."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaffer.operators import features as FE
from gaffer.operators import requests as RQ
from gaffer.operators import selection as SE
from gaffer.plans import forecast
from gaffer.session import fresh_dir, ship_package
from gaffer.sources import payloads as P
from gaffer.sources import storage as ST

LIST_BUDGET = 1000
PROFILE = {"first_team_factor": 0.9, "bench_factor": 0.1, "captain_factor": 0.9, "vice_factor": 0.1, "transfer_penalty": 4.0}


def managers_squads(spark: SparkSession, root: str) -> DataFrame:
    """``entry, squad, squad_prices, total_budget`` of every manager with a squad.

    Logged-in managers have their selling prices and money in the bank; all
    others list prices (null) and the standard budget.
    """
    public = RQ.squad_sizes(spark, root).select("entry", F.col("squad").alias("public"))
    picks = lambda field: F.transform("p.picks", lambda x: x[field].try_cast("bigint"))
    private = P.newest_private_squads(spark, root).select(
        "entry", picks("element").alias("private"), picks("selling_price").alias("squad_prices"),
        F.coalesce(F.col("p.transfers.bank").try_cast("bigint"), F.lit(0)).alias("bank"))
    selling = F.aggregate("squad_prices", F.lit(0).cast("bigint"), lambda a, x: a + F.coalesce(x, F.lit(0)))
    return public.join(private, "entry", "full").select(
        "entry", F.coalesce("private", "public").alias("squad"), "squad_prices",
        F.coalesce(selling + F.col("bank"), F.lit(LIST_BUDGET)).cast("bigint").alias("total_budget"))


def weekly_recommendations(spark: SparkSession, root: str, start_event: int | None = None, end_event: int | None = None,
                           out: str | None = None) -> DataFrame:
    """Retrain the points model, publish its forecasts, and choose every manager's best squad by them.

    The forecasts overwrite ``out/predictions``.  They cover the coming gameweek
    unless a range is given.  Squads that break a selection rule are ``invalid``.
    """
    ship_package(spark)
    predictions = forecast.update_predictions(spark, root, out or fresh_dir(spark, "warehouse"))
    season = P.resolve_season(P.read_table(spark, root, "bootstrap_payloads"), None)
    coming = FE.current_gameweek(spark, root, season).first()["current"] + 1
    ha, hb = start_event or coming, end_event or start_event or coming
    asked = managers_squads(spark, root).withColumns({k: F.lit(v) for k, v in PROFILE.items()}).withColumns({
        "request_id": F.col("entry"), "transfer_limit": F.lit(15).cast("bigint"), "ha": F.lit(ha).cast("bigint"),
        "hb": F.lit(hb).cast("bigint")})
    asked = ST.staged(asked.withColumn("valid", RQ.first_error(F.size("squad")).isNull()), "weekly")
    valid = asked.where("valid")
    pools = SE.horizon_pools(spark, root, season, valid.select("ha", "hb").distinct(), predictions)
    solved = SE.solve_requests(valid, pools).withColumnRenamed("request_id", "entry")
    return asked.select("entry", "total_budget").join(solved, "entry", "left").withColumn(
        "status", F.coalesce("status", F.lit("invalid")))

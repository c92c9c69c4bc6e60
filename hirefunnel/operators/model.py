"""The chance that an application is qualified, learned from where it came from.

Each job, publisher, campaign, group, company and hour of day is described by
its rate of qualified applications, pulled toward the overall rate where it has
few. So the model has one weight for each kind, however many jobs there are. One
half of the training applications gives the rates, the other fits a logistic
regression on them, so that no application explains itself. The split is by a
hash of ``create_time``, the same on every run.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirefunnel.operators.joins import join_lookup
from hirefunnel.operators.warehouse import attach_company
from hirefunnel.schema import QUALIFIED, UNQUALIFIED
from hirefunnel.sources.session import shared_root

FEATURES = ["job_id", "publisher_id", "campaign_id", "group_id", "company_id", "hours"]
PRIOR_APPLICATIONS = 20.0


def applications(events: DataFrame, job: DataFrame) -> DataFrame:
    """Qualified and unqualified events with their features and a 0/1 label."""
    apps = events.where(F.col("custom_track").isin(QUALIFIED, UNQUALIFIED)).select(
        "create_time",
        *FEATURES[:4],
        F.hour("event_time").alias("hours"),
        (F.col("custom_track") == F.lit(QUALIFIED)).cast("int").alias("qualified"),
    )
    return attach_company(apps, job).withColumn("company_id", F.coalesce("company_id", F.lit(0).cast("bigint")))


def split(create_time, fraction: float = 0.2, seed: int = 17):
    """``held_out``, ``rates`` or ``fit`` for an event, in fixed shares."""
    h = F.pmod(F.xxhash64(create_time, F.lit(seed)), F.lit(1000))
    held_out = int(fraction * 1000)
    return F.when(h < held_out, "held_out").when(h < held_out + (1000 - held_out) // 2, "rates").otherwise("fit")


def add_rates(apps: DataFrame) -> DataFrame:
    """Each feature's smoothed log odds of a qualified application, from the ``rates`` share alone."""
    known = apps.where(F.col("part") == "rates")
    total = known.agg(F.avg("qualified")).first()[0]
    overall = min(max(0.5 if total is None else total, 0.001), 0.999)
    odds = lambda rate: F.log(rate / (1 - rate))
    for c in FEATURES:
        rate = (F.sum("qualified") + F.lit(PRIOR_APPLICATIONS * overall)) / (F.count("*") + F.lit(PRIOR_APPLICATIONS))
        apps = join_lookup(apps, known.groupBy(c).agg(odds(rate).alias(f"odds_{c}")), c)
    return apps.fillna(math.log(overall / (1 - overall)), [f"odds_{c}" for c in FEATURES])


def fit_and_score(events: DataFrame, job: DataFrame, reg_param: float = 0.001, max_iter: int = 50, fraction: float = 0.2) -> DataFrame:
    """Every application with ``p_qualified``; ``held_out`` marks those the model never saw."""
    apps = applications(events, job).withColumn("part", split(F.col("create_time"), fraction))
    # Each feature's rates and the fit read the applications again; without a checkpoint each would clean the whole log anew.
    shared_root(events.sparkSession)
    apps = add_rates(apps.checkpoint())
    data = VectorAssembler(inputCols=[f"odds_{c}" for c in FEATURES], outputCol="features").transform(apps)
    model = LogisticRegression(labelCol="qualified", regParam=reg_param, maxIter=max_iter).fit(data.where(F.col("part") == "fit"))
    return model.transform(data).select(
        "create_time", *FEATURES, "qualified", (F.col("part") == "held_out").alias("held_out"), vector_to_array("probability")[1].alias("p_qualified")
    )

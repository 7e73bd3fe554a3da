import os

from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from crmhouse.jobs import reports
from crmhouse.jobs.warehouse import ensure_warehouse
from crmhouse.plans.propensity import area_under_roc
from tests.conftest import data_dir


def test_close_propensity_beats_chance_on_held_out_deals(spark, tmp_root):
    folder, root = data_dir("sf0.01"), os.path.join(tmp_root, "medium")
    build = ensure_warehouse(spark, folder, root=root)
    auc = reports.deal_close_propensity_quality(spark, folder, root=root)
    assert auc > 0.52
    scores = reports.deal_close_propensity(spark, folder, root=root)
    open_deals = build.table("sales.deal").where(F.col("status_id") == 4).count()
    assert scores.count() == open_deals == scores.select("deal_id").distinct().count()
    bounds = scores.agg(F.min("close_score"), F.max("close_score")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_area_under_roc_counts_pairs_in_order(spark):
    # Made-up scores: of the six pairs of a closed and an open deal, four are in order and one is a tie.
    scores = [(1.0, 0.9), (1.0, 0.5), (0.0, 0.5), (0.0, 0.1), (0.0, 0.7)]
    scored = spark.createDataFrame([(label, Vectors.dense(1 - p, p)) for label, p in scores], ["label", "probability"])
    assert area_under_roc(scored) == 4.5 / 6

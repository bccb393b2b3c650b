"""Properties: deduplication ignores input order and partitioning; dimension keys are unique."""

import os

from pyspark.sql import functions as F

from tests.oracle import rows_of
from tickerlake.operators import staging
from tickerlake.sources import tables


def test_dedup_ignores_order_and_partitioning(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    for name, stg in (("company_info_data", staging.stg_company), ("news_data", staging.stg_news)):
        raw = tables.read_table(spark, data_dir, name)
        shuffled = raw.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
        assert rows_of(stg(raw).toPandas()) == rows_of(stg(shuffled).toPandas())


def test_dimension_keys_are_unique(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    company = staging.stg_company(tables.read_table(spark, data_dir, "company_info_data"))
    news = staging.stg_news(tables.read_table(spark, data_dir, "news_data"))
    assert company.count() == company.select("symbol", "date").distinct().count()
    assert news.count() == news.select("symbol", "url").distinct().count()

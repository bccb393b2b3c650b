"""Company and news dimensions, rebuilt in full from the raw tables.

Both are written only after their input has been validated, because replacing a
Parquet table clears the old files before the new ones are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.company import snapshot_versions
from tickerlake.operators.staging import stg_company, stg_news
from tickerlake.sources import tables


class InvalidInput(ValueError):
    """The input breaks a rule the dimension relies on; the table was not touched."""


def validate_not_null(df: DataFrame, columns: list[str], what: str) -> None:
    """Fail when any of ``columns`` is NULL in some row (one aggregate pass, columns pruned)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    broken = {c: counts[c] for c in columns if counts[c]}
    if broken:
        raise InvalidInput(f"{what}: NULL values in required columns {broken}")


def build_dim_company(company_info: DataFrame, target_path: str) -> None:
    validate_not_null(company_info, ["symbol"], "company_info_data")
    tables.replace(stg_company(company_info), target_path)


def build_dim_news(news: DataFrame, target_path: str) -> None:
    validate_not_null(news, ["symbol", "url"], "news_data")
    tables.replace(stg_news(news), target_path)


def build_company_versions(company_info: DataFrame, target_path: str) -> None:
    """Replace the table of company versions, each with the dates it holds for."""
    versions = snapshot_versions(stg_company(company_info))
    repeated = versions.groupBy("symbol", "valid_from").count().where("count > 1").limit(5).collect()
    if repeated:
        raise InvalidInput(f"company versions repeat (symbol, valid_from): {[(r.symbol, r.valid_from) for r in repeated]}")
    tables.replace(versions, target_path)

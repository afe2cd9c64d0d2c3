"""Repair and reprocess quarantined rows whose numeric fields only have formatting problems."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.etl.cleaning import first_ids_per_url, validate_listings
from forecourt.functions.clock import time_or_now
from forecourt.operators.ordering import with_row_id
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.sources.scratch import materialize

# Regex replacements for each raw numeric column, applied in order: spaces, unit suffix, decimals.
_STRIP_SPACES = (r"[ \xA0]", "")
_STRIP_ZERO_FRACTION = (r"\.0\z", "")
REPAIRS = {
    "price_raw": (_STRIP_SPACES, (r"₽\z", ""), (r",([0-9]{1,2})\z", ".$1")),
    "year_raw": (_STRIP_SPACES, (r"г\.\z", ""), _STRIP_ZERO_FRACTION),
    "mileage_raw": (_STRIP_SPACES, (r"км\z", ""), _STRIP_ZERO_FRACTION),
}


class ReplayResult(NamedTuple):
    """The updated ODS and quarantine tables, and the outcome of each replayed row."""

    listings: DataFrame
    rejected: DataFrame
    outcomes: DataFrame


def apply_repairs(column: str) -> Column:
    """Normalize a raw numeric column using its `REPAIRS` patterns."""
    text = F.col(column)
    for pattern, replacement in REPAIRS[column]:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def replay_quarantine(
    ods: DataFrame,
    quarantine: DataFrame,
    staging: DataFrame,
    rules: Rules = DEFAULT_RULES,
    created_at: datetime | None = None,
) -> ReplayResult:
    """Repair and revalidate the `staging` rows that were quarantined as malformed.

    Each row's `outcome` is 'recovered' or its rejection reason. Existing listings are never
    updated, so a row whose url is in the ODS or an earlier recovered row is a 'duplicate_url'.
    Recovered rows continue the ODS id sequence as `ods_id`. The rest stay in quarantine unchanged.
    """
    malformed_ids = quarantine.filter("reason = 'malformed'").select("id")
    candidates = staging.drop("raw_json").join(malformed_ids, "id", "left_semi")
    candidates = candidates.withColumns(
        {column: apply_repairs(column) for column in REPAIRS}
    )
    validated = materialize(validate_listings(candidates, rules))

    new_rows = first_ids_per_url(validated.filter("reason IS NULL")).join(
        ods.select("url"), "url", "left_anti"
    )
    next_id = (ods.agg(F.max("id")).first()[0] or 0) + 1
    recovered = with_row_id(new_rows.select("id"), ["id"], "ods_id", next_id)
    inserts = validated.join(recovered, "id").withColumns(
        {"id": F.col("ods_id"), "created_at": time_or_now(created_at)}
    )

    is_recovered = F.col("ods_id").isNotNull()
    dedup_outcome = F.when(is_recovered, "recovered").otherwise("duplicate_url")
    numeric_columns = ("year", "price_rub", "mileage_km")
    return ReplayResult(
        listings=ods.unionByName(inserts.select(*schemas.ODS.names)),
        rejected=quarantine.join(recovered, "id", "left_anti"),
        outcomes=validated.join(recovered, "id", "left").select(
            "id",
            F.coalesce("reason", dedup_outcome).alias("outcome"),
            "ods_id",
            *[
                F.when(is_recovered, F.col(name)).alias(name)
                for name in numeric_columns
            ],
        ),
    )

"""Order history: every version of an order that landed, with the period in which it was the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.clean import KEY, keep_first
from tidemark.sources.bronze import RECORD_FIELDS

#: Of an order's records that landed at one time, the first by these columns is its state.
STATE_ORDER = ["transaction_date", "amount", "product_id", "customer_id", "quantity", "discount_code", "payment_method"]


def order_versions(states: DataFrame) -> DataFrame:
    """Join consecutive equal states of each order into versions.

    ``states`` has the record fields, ``valid_from`` and ``stored``, which tells states of a
    stored history from new ones; at equal times the stored one counts. Null equals null and
    NaN equals NaN. ``valid_to`` is the start of the order's next version. Rows without an
    order key are left out.
    """
    order = [F.col("stored").desc(), *(F.col(c).asc_nulls_last() for c in STATE_ORDER)]
    states = keep_first(states.where(F.col(KEY).isNotNull()), [KEY, "valid_from"], order)
    by_time = Window.partitionBy(KEY).orderBy("valid_from")
    record = F.struct(*RECORD_FIELDS)
    changed = states.withColumn("_same", record.eqNullSafe(F.lag(record).over(by_time))).where("not _same").drop("_same")
    return changed.select(*RECORD_FIELDS, "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"), "stored")

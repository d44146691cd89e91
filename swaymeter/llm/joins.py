"""Broadcast or shuffle joins against a lookup table whose size is unknown until it is materialised."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

from swaymeter.sources.scratch import materialize

# Session config key and default for the broadcast row threshold. Side tables have only a few numeric columns.
BROADCAST_ROWS_SETTING = "spark.swaymeter.llm.broadcastRows"
BROADCAST_ROWS = 250_000
SALT_BUCKETS = 16


class SideTable:
    """A narrow, materialised lookup table. It is broadcast if within the row threshold, and shuffled otherwise."""

    def __init__(self, df: DataFrame):
        self.rows = materialize(df.hint("rebalance"))
        self.count = self.rows.count()
        self.is_small = self.count <= int(
            df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(BROADCAST_ROWS))
        )

    def attach(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        salt: Column | None = None,
    ) -> DataFrame:
        """Join ``df`` with this table on ``keys``.

        If the join keys may be skewed, pass a ``salt`` column that varies within a key. A shuffle join then
        spreads each hot key over several partitions, which adaptive query execution splits further by size.
        """
        if self.is_small:
            return df.join(broadcast(self.rows), list(keys), how)
        if salt is None:
            return df.join(self.rows, list(keys), how)
        replicated = self.rows.withColumn(
            "_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
        )
        salted = df.withColumn("_salt", pmod(F.hash(salt), lit(SALT_BUCKETS)))
        return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")

"""Dimension tables whose keys stay the same from load to load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.numbering import continue_numbering
from quarry.sources.storage import publish_version, read_all_versions


def extend_dimension(members: DataFrame, identity: Sequence[str], key: str, base: str) -> DataFrame:
    """Number the members not yet stored under ``base``, after the highest key, and return all of them.

    ``members`` may repeat; those with a null in ``identity`` get no key. Each load writes only its
    new members, as a further version of the table, and a load that failed half-way leaves nothing
    behind: its members are numbered again by the next one.
    """
    spark = members.sparkSession
    wanted = members.select(*identity).dropna().distinct()
    known = read_all_versions(spark, base)
    if known is None:
        new, highest = wanted, 0
    else:
        new, highest = wanted.join(known, list(identity), "left_anti"), known.agg(F.max(key)).first()[0] or 0
    publish_version(continue_numbering(new, list(identity), highest, name=key), base)
    return read_all_versions(spark, base)

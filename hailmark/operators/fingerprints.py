"""Row hashes for comparing wide rows without shuffling all of their columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, xxhash64

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit hash of `columns` as the two bigint `FINGERPRINT_COLUMNS`.

    Rows that `groupBy` treats as equal get the same hash. The probability of any collision among
    a trillion distinct rows is about 1e-15.
    """
    # Spark's hash functions skip nulls, so add null flags to distinguish (null, 1) from (1, null).
    hash_inputs = [*columns, *map(isnull, columns)]
    return [
        xxhash64(lit(name), *hash_inputs).alias(name) for name in FINGERPRINT_COLUMNS
    ]

"""Price bands.

A listing falls in the low band (``bassa``) below 20,000, in the medium band
(``media``) from 20,000 to 50,000 with both limits included, and in the high
band (``alta``) above. The labels are the ones the reports use as column
suffixes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels, low to high, and the two limits that separate them.
BAND_LABELS: tuple[str, str, str] = ("bassa", "media", "alta")
LOW_LIMIT = 20000
HIGH_LIMIT = 50000


def price_band(
    price: Column | str,
    low: float = LOW_LIMIT,
    high: float = HIGH_LIMIT,
    labels: tuple[str, str, str] = BAND_LABELS,
    unpriced_band: str | None = None,
) -> Column:
    """Band of a price: ``labels[0]`` below ``low``, ``labels[1]`` up to ``high``
    inclusive, ``labels[2]`` above.

    A NULL price gets ``unpriced_band`` (NULL by default). Spark orders NaN
    above every number, so a NaN price lands in the top band; callers that
    must not band NaN filter it out first. With ``unpriced_band=labels[2]``
    the band acts like a plain CASE whose ELSE branch is the top band.
    Bucketizer is not used: its bins are right-open and would put ``high``
    itself in the top band.
    """
    p = F.col(price) if isinstance(price, str) else price
    banded = F.when(p < low, F.lit(labels[0])).when(p <= high, F.lit(labels[1])).when(p > high, F.lit(labels[2]))
    if unpriced_band is not None:
        banded = banded.otherwise(F.lit(unpriced_band))
    return banded

"""Column expressions for amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import col


def reconciled_sales(sales, quantity, price) -> Column:
    """Line amount: with a price, |price| x quantity (NULL quantity gives NULL,
    a negative quantity keeps its sign); without one, the amount as sent."""
    sales, quantity, price = col(sales), col(quantity), col(price)
    return (F.when(price.isNotNull(), F.abs(price) * quantity)
            .otherwise(sales).cast("decimal(12,2)"))


def reconciled_price(sales, quantity, price) -> Column:
    """Unit price: |price| when sent; otherwise sales / quantity rounded to two
    places and then again to a whole number, both half away from zero
    (7.49 / 3 gives 3.00). NULL when quantity is 0 or NULL or sales is NULL."""
    sales, quantity, price = col(sales), col(quantity), col(price)
    derived = F.round(F.round(sales / F.nullif(quantity, F.lit(0)), 2), 0)
    return (F.when(price.isNotNull(), F.abs(price))
            .otherwise(derived).cast("decimal(12,2)"))


def clamp_floor(c, floor=0, dtype: str | None = None) -> Column:
    """NULL or values below ``floor`` become ``floor``."""
    c = col(c)
    out = F.when(c.isNull() | (c < F.lit(floor)), F.lit(floor)).otherwise(c)
    return out.cast(dtype) if dtype else out

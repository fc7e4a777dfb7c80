"""Order-independent summation of doubles of any magnitude.

A sum is a struct with two fields. ``low`` accumulates the remainders modulo 2^32 as decimals.
``high`` holds one counter (a *limb*) for each further 32 bits of the double range, and stays null
for realistic values. Aggregation takes a single pass, needs no prior knowledge of the value range,
and keeps fixed-size state per group regardless of how many values are corrupt.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LIMB_BASE = 2.0**32
# Finite doubles are below 2^1024, and a 53-bit significand spans at most three limbs.
N_LIMBS = 31
LIMBS_PER_VALUE = 3


def to_exact_parts(value: Column, scale: int) -> Column:
    """Encode a finite double as an exact-sum struct, rounded to ``scale`` decimal places."""
    # Add one bit of headroom so that rounding error in log2 cannot drop the top limb.
    top_limb = ((F.log2(F.abs(value)) + 1) / 32).cast("int")
    limb_offset = F.greatest(top_limb - LIMBS_PER_VALUE, F.lit(0))
    limbs = [
        (value / F.pow(LIMB_BASE, limb_offset + i + 1) % LIMB_BASE).cast("long")
        for i in range(LIMBS_PER_VALUE)
    ]
    high = F.concat(F.array_repeat(F.lit(0).cast("long"), limb_offset), F.array(*limbs))
    return F.struct(
        (value % LIMB_BASE).cast(f"decimal(28,{scale})").alias("low"),
        F.when(F.abs(value) >= LIMB_BASE, high).alias("high"),
    )


def exact_sum(parts_col: str) -> Column:
    """Aggregate the exact-sum structs in ``parts_col`` into a single struct."""
    limbs_sql = ", ".join(f"sum(get({parts_col}.high, {i}))" for i in range(N_LIMBS))
    high = F.when(F.count(f"{parts_col}.high") > 0, F.expr(f"array({limbs_sql})"))
    return F.struct(F.sum(f"{parts_col}.low").alias("low"), high.alias("high"))


def exact_sum_to_double(total: Column, scale: int) -> Column:
    """Convert an exact-sum struct to a double. Its parts cancel exactly before any rounding."""
    limbs = F.reverse(F.array_compact(total["high"]))
    high = F.nvl(
        F.aggregate(limbs, F.lit(0.0), lambda acc, limb: (acc + limb) * LIMB_BASE),
        F.lit(0.0),
    )
    decimal_sum = high.try_cast("decimal(18,0)") + total["low"].try_cast(
        f"decimal(37,{scale})"
    )
    return F.coalesce(decimal_sum.cast("double"), high + total["low"].cast("double"))

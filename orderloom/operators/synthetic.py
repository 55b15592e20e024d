"""Generate deterministic synthetic tables of any size, with configurable defect rates.

Every value is derived from the seed string and the row number, so generation needs no shuffle and
the output does not depend on partitioning.
"""

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.draws import SeededRandom
from orderloom.functions.times import (
    SECONDS_PER_DAY,
    hours_interval,
    instant,
    seconds_interval,
)
from orderloom.model import CATEGORIES, MONEY, ORDER_ITEMS, ORDERS, OrderTables, Period

# The percentage of generated versions in each channel and in each status.
CHANNEL_WEIGHTS = {"site": 50, "ozon": 30, "b24": 20}
STATUS_WEIGHTS = {
    "delivered": 72,
    "cancelled": 15,
    "shipped": 3,
    "prod_started": 4,
    "paid": 4,
    "created": 2,
}
SELLER_COUNT = 30
# The fraction of delivered versions that are updated after delivery.
LATE_UPDATE_SHARE = 0.3

# Inclusive ranges from which generated values are sampled uniformly.
UNKNOWN_SELLER_IDS = (SELLER_COUNT + 1, SELLER_COUNT + 3)
TRANSIT_DAYS = (2, 30)
TRANSIT_EXTRA_HOURS = (1, 12)
UPDATE_HOURS_AFTER_ORDER = (1, 240)
UPDATE_HOURS_AFTER_DELIVERY = (1, 48)
LINES_PER_ORDER = (1, 5)
ARTICLE_NUMBERS = (1000, 9999)
QUANTITIES = (1, 5)
BAD_QUANTITIES = (-1, 0)
UNIT_COSTS = (50, 500)
PRICE_FACTORS = (1.15, 1.70)
MISPRICING_FACTORS = (0.3, 0.9)

_ROWS_PER_TASK = 1_000_000
# Ten-digit keys. The multiplier is coprime to the key count, so it permutes the key space.
_LOWEST_KEY = 10**9
_KEY_COUNT = 9 * 10**9
_KEY_MULTIPLIER = 982_451_653
# Odd multipliers, small enough to multiply by 42-bit ids without overflow.
_SHUFFLE_MULTIPLIERS = (1_296_121, 868_669, 1_535_219)


@dataclass(frozen=True)
class DefectRates:
    """The fraction of generated rows with each defect."""

    repeated_key: float = 0.05
    unknown_seller: float = 0.005
    bad_quantity: float = 0.01
    pricing_error: float = 0.02

    def __post_init__(self) -> None:
        if not all(0 <= rate <= 1 for rate in astuple(self)):
            raise ValueError(f"rates must lie between 0 and 1, got {self}")


DEFAULT_DEFECTS = DefectRates()


def generate_sellers(spark: SparkSession) -> DataFrame:
    return spark.range(1, SELLER_COUNT + 1, numPartitions=1).withColumn(
        "name", F.format_string("Seller %03d", "id")
    )


def generate_versions(
    spark: SparkSession,
    seed: str,
    count: int,
    period: Period,
    defects: DefectRates = DEFAULT_DEFECTS,
) -> DataFrame:
    """Generate `count` order versions with ids from 1 and dates uniform over `period`."""
    if count < 0:
        raise ValueError(f"count must not be negative, got {count}")
    num_partitions = max(spark.sparkContext.defaultParallelism, count // _ROWS_PER_TASK)
    rng = SeededRandom(seed, F.col("id"))
    offset_seconds = F.floor(rng.uniform("date", 0, period.days * SECONDS_PER_DAY))
    seller_id = F.when(
        rng.chance("has_unknown_seller", defects.unknown_seller),
        rng.whole("unknown_seller", *UNKNOWN_SELLER_IDS),
    ).otherwise(rng.whole("seller", 1, SELLER_COUNT))
    ids = spark.range(1, count + 1, numPartitions=num_partitions)
    orders = _with_key_numbers(ids, seed, defects.repeated_key).withColumns(
        {
            "date": instant(period.cutoff) + seconds_interval(offset_seconds),
            "channel": rng.weighted("channel", CHANNEL_WEIGHTS),
            "seller_id": seller_id,
            "status": rng.weighted("status", STATUS_WEIGHTS),
        }
    )

    transit_days = rng.whole("transit_days", *TRANSIT_DAYS)
    transit = hours_interval(
        24 * transit_days + rng.whole("transit_hours", *TRANSIT_EXTRA_HOURS)
    )
    is_delivered = F.col("status") == "delivered"
    after_delivery = hours_interval(
        rng.whole("hours_after_delivery", *UPDATE_HOURS_AFTER_DELIVERY)
    )
    after_order = hours_interval(
        rng.whole("hours_after_order", *UPDATE_HOURS_AFTER_ORDER)
    )
    updated_at = F.when(
        is_delivered & rng.chance("updated_after_delivery", LATE_UPDATE_SHARE),
        F.col("delivered_at") + after_delivery,
    ).otherwise(F.col("date") + after_order)
    return (
        orders.withColumn(
            "external_id", _generate_business_key(seed, F.col("key_number"))
        )
        .withColumn("delivered_at", F.when(is_delivered, F.col("date") + transit))
        .withColumn("updated_at", updated_at)
        .select(ORDERS.columns)
    )


def _with_key_numbers(ids: DataFrame, seed: str, duplicate_rate: float) -> DataFrame:
    """Add `key_number`: a new number for an original row, or a lower id's number for a duplicate.

    Ids are permuted within blocks bounded by consecutive powers of two. The first positions in
    each block are the originals, numbered by position. All key numbers in use in earlier blocks
    are therefore known, so a duplicate can sample one without a lookup.
    """

    def floor_power_of_two(number: Column) -> Column:
        return F.pow(2, F.length(F.bin(number)) - 1).cast("long")

    def count_originals(block_size: Column) -> Column:
        return F.greatest(F.ceil(block_size * (1 - duplicate_rate)), F.lit(1))

    power, position = F.col("power"), F.col("place")
    df = ids.withColumns(
        {"power": floor_power_of_two(F.col("id")), "place": F.col("id")}
    )
    for multiplier in _SHUFFLE_MULTIPLIERS:
        offset = SeededRandom(seed, power).whole(f"shuffle_{multiplier}", 0, power - 1)
        df = df.withColumn("place", (position * multiplier + offset) % power)
        df = df.withColumn("place", position.bitwiseXOR(F.shiftright(position, 5)))

    rng = SeededRandom(seed, F.col("id"))
    earlier_power = floor_power_of_two(rng.whole("earlier_id", 1, power - 1))
    reused_key = earlier_power + rng.whole(
        "earlier_place", 0, count_originals(earlier_power) - 1
    )
    key_number = F.when(position < count_originals(power), power + position).otherwise(
        reused_key
    )
    return df.select("id", key_number.alias("key_number"))


def _generate_business_key(seed: str, key_number: Column) -> Column:
    """Map each key number to a unique, scrambled key. Beyond nine billion, keys get more digits."""
    offset = SeededRandom(seed).whole("key_shift", 0, _KEY_COUNT - 1)
    permuted = (key_number % _KEY_COUNT * _KEY_MULTIPLIER + offset) % _KEY_COUNT
    range_start = F.floor(key_number / _KEY_COUNT) * (_LOWEST_KEY + _KEY_COUNT)
    return F.concat(
        F.lit("ORD-"), (range_start + _LOWEST_KEY + permuted).cast("string")
    )


def generate_items(
    versions: DataFrame, seed: str, defects: DefectRates = DEFAULT_DEFECTS
) -> DataFrame:
    """Generate one to five priced order lines per `id` in `versions`, numbered by `line_no`."""
    line_count = (
        SeededRandom(seed, F.col("id"))
        .whole("line_count", *LINES_PER_ORDER)
        .cast("int")
    )
    lines = versions.select(
        F.col("id").alias("order_id"),
        F.explode(F.sequence(F.lit(1), line_count)).alias("line_no"),
    )
    rng = SeededRandom(seed, F.col("order_id"), F.col("line_no"))
    article_number = rng.whole("article", *ARTICLE_NUMBERS).cast("string")
    qty = F.when(
        rng.chance("has_bad_quantity", defects.bad_quantity),
        rng.whole("bad_quantity", *BAD_QUANTITIES),
    ).otherwise(rng.whole("quantity", *QUANTITIES))
    cost_cents = F.col("whole_cost") * 100
    revenue_cents = F.when(
        rng.chance("has_pricing_error", defects.pricing_error),
        F.greatest(
            cost_cents * rng.uniform("error_factor", *MISPRICING_FACTORS), F.lit(0)
        ),
    ).otherwise(cost_cents * rng.uniform("price_factor", *PRICE_FACTORS))
    return (
        lines.withColumn("qty", qty)
        .withColumn("whole_cost", F.col("qty") * rng.whole("unit_cost", *UNIT_COSTS))
        .select(
            "order_id",
            "line_no",
            F.concat_ws("-", rng.pick("category", CATEGORIES), article_number).alias(
                "sku"
            ),
            "qty",
            (F.rint(revenue_cents).cast("int") * F.expr("0.01"))
            .cast(MONEY)
            .alias("revenue"),
            F.col("whole_cost").cast(MONEY).alias("cost"),
        )
    )


def generate_tables(
    spark: SparkSession,
    seed: str,
    count: int,
    period: Period,
    defects: DefectRates = DEFAULT_DEFECTS,
) -> OrderTables:
    """Generate sellers, `count` order versions and their order lines."""
    versions = generate_versions(spark, seed, count, period, defects)
    items = generate_items(versions, seed, defects).select(ORDER_ITEMS.columns)
    return OrderTables(generate_sellers(spark), versions, items)

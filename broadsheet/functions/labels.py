"""Categorical labels for grouping authors, readers, devices and articles."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each band to its exclusive upper bound.
AGE_BANDS = {"<18": 18, "18-24": 25, "25-34": 35, "35-44": 45, "45-54": 55}
FOLLOWER_BANDS = {"nano": 10_000, "micro": 100_000, "mid": 500_000, "macro": 1_000_000}

# Indonesian education codes, from high school to doctorate.
EDUCATION_LEVELS = {"SMA": 1, "D3": 2, "S1": 3, "S2": 4, "S3": 5}

# Maps each channel id in the headline feed to its category.
CHANNEL_CATEGORIES = {
    "1": "news",
    "2": "entertainment",
    "3": "woman",
    "4": "mom",
    "5": "bola-sports",
    "6": "tekno-sains",
    "7": "otomotif",
    "8": "food-travel",
    "9": "bolanita",
    "10": "bisnis",
}
CATEGORIES = tuple(CHANNEL_CATEGORIES.values())
OTHER_CATEGORY = "other"


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, or `otherwise` if none match."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def age_group(age: Column) -> Column:
    """Return the age band, or `Unknown` if the age is null."""
    bands = {label: age < upper_bound for label, upper_bound in AGE_BANDS.items()}
    return first_matching_label({"Unknown": age.isNull(), **bands}, otherwise="55+")


def follower_tier(followers: Column) -> Column:
    """Return the tier for an author's follower count, treating null as zero."""
    follower_count = F.coalesce(followers, F.lit(0))
    return first_matching_label(
        {
            label: follower_count < upper_bound
            for label, upper_bound in FOLLOWER_BANDS.items()
        },
        otherwise="mega",
    )


def edu_level(code: Column) -> Column:
    """Return the rank of an education code, or 0 if there is no exact match."""
    return F.coalesce(_map_lookup(EDUCATION_LEVELS, code), F.lit(0))


def device_class(device: Column) -> Column:
    """Classify a free-text device as `mobile`, `tablet` or `desktop`, or `unknown` if it is null or empty."""
    conditions = {
        "unknown": device.isNull() | (device == ""),
        "mobile": device.rlike("(?i)mobile"),
        "tablet": device.rlike("(?i)tablet"),
    }
    return first_matching_label(conditions, otherwise="desktop")


def channel_category(channel_id: Column, slug: Column) -> Column:
    """Return the channel slug if non-empty, falling back to the category for its id and then to `other`."""
    return F.coalesce(
        F.when(slug != "", slug),
        _map_lookup(CHANNEL_CATEGORIES, channel_id),
        F.lit(OTHER_CATEGORY),
    )


def _map_lookup(mapping: Mapping[str, object], key: Column) -> Column:
    return F.try_element_at(
        F.create_map(*[F.lit(item) for entry in mapping.items() for item in entry]), key
    )

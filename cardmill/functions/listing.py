"""Extract attributes from a listing's URL, title and facet labels."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, when

from cardmill.functions.text import first_match

ITEM_LINK_PATTERN = "/itm/([0-9]+)"
GB_PER_TB = 1000

_SIZE_PATTERN = r"(?i)(?<![0-9])([0-9]{1,4}) ?"


def item_number(url: Column) -> Column:
    """Extract the item number as a string, ignoring the host and tracking parameters; null if absent."""
    return first_match(url, ITEM_LINK_PATTERN, 1)


def title_ram_gb(title: Column) -> Column:
    """Extract the RAM size in GB from a title, e.g. ``16GB RAM``."""
    return first_match(title, f"{_SIZE_PATTERN}GB RAM", 1).cast("int")


def title_ssd_gb(title: Column) -> Column:
    """Extract the SSD size in GB from a title, e.g. ``512GB SSD`` or ``1 TB SSD``."""
    pattern = f"{_SIZE_PATTERN}([GT])B SSD"
    gb_per_unit = when(
        regexp_extract(title, pattern, 2).isin("T", "t"), GB_PER_TB
    ).otherwise(1)
    return first_match(title, pattern, 1).cast("int") * gb_per_unit


def label_gb(label: Column) -> Column:
    """Parse a facet label that contains only a size in GB, e.g. ``16 GB`` or ``16gb``."""
    return first_match(label, rf"\A{_SIZE_PATTERN}GB\z", 1).cast("int")

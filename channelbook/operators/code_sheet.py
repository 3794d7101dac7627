"""Look up tags in the voucher code sheet for exports that have codes but no tags."""

from pyspark.sql import DataFrame

from channelbook.functions.text import normalize_code, text_prefix
from channelbook.operators.frames import aggregate, with_columns
from channelbook.operators.lookups import prepare_lookup
from channelbook.settings.verticals import CODE_FAMILY_LENGTH


def get_latest_per_prefix(code_sheet: DataFrame) -> DataFrame:
    """Deduplicate the sheet by code prefix, keeping the last row's category even if it is blank.

    ``first_category`` is the category of the prefix's first row, and ``categories`` is its number
    of distinct categories.
    """
    prefix = text_prefix(normalize_code("discountcode"), CODE_FAMILY_LENGTH)
    return aggregate(
        code_sheet.filter("discountcode IS NOT NULL"),
        [f"{prefix} AS prefix"],
        row_pos="max(row_pos)",
        category="max_by(discountcategory, row_pos)",
        first_category="min_by(discountcategory, row_pos)",
        sheet_rows="count(*)",
        categories="count(DISTINCT discountcategory)",
    )


def tag_by_code_prefix(facts: DataFrame, prefix_lookup: DataFrame) -> DataFrame:
    """Set each fact's ``tag`` from its code prefix, and add ``first_tag`` and ``in_sheet``."""
    tags = prefix_lookup.selectExpr(
        "prefix", "category AS tag", "first_category AS first_tag", "true AS in_sheet"
    )
    keyed_facts = with_columns(
        facts.drop("tag"), prefix=text_prefix("discount_code", CODE_FAMILY_LENGTH)
    )
    return keyed_facts.join(prepare_lookup(tags), "prefix", "left").drop("prefix")

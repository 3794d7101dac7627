"""Bitmask encoding for sets of channel labels.

A mask is a plain integer, so an order's channels can be combined with ``bit_or`` in a hash
aggregate with a fixed-width buffer, regardless of how many rows the order has.
"""

from channelbook.functions.sql import lookup, names_where
from channelbook.settings.verticals import LABELS

LABEL_BITS = {label: 1 << position for position, label in enumerate(LABELS)}


def label_bit(label: str) -> str:
    """Return the bitmask for a single label."""
    return lookup(label, LABEL_BITS)


def decode_label_mask(mask: str) -> str:
    """Decode a bitmask into an array of labels in alphabetical order."""
    return names_where(
        {label: f"({mask} & {bit}) != 0" for label, bit in LABEL_BITS.items()}
    )

"""Input readers, output writers and incrementally updated tables."""

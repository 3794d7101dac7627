"""Business settings: periods, verticals with their attribution rules, and the report layout."""

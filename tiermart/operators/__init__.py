"""Reusable DataFrame operators: latest-row upserts, data-quality rules,
lookups and surrogate keys, trailing-window measures, keyed overrides and
regression training."""

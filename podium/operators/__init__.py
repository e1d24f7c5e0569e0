"""Reusable DataFrame operators: filters, counts and whole-table aggregates,
category shares, arg-best per group, top-n, field projection and
evaluate-once columns."""

"""Spark analytics for athlete rosters.

Reads raw roster text and roster snapshots, cleans and validates them, and
computes head counts, gender shares, body-measure extremes and means,
tallest/youngest athletes per country, ages and BMI, data-quality checks,
approximate statistics and streaming versions of the main reports.
"""

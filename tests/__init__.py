"""Tests of the rebate engine."""

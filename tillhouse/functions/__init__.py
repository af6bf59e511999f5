"""Scalar and aggregate expressions shared by the jobs."""

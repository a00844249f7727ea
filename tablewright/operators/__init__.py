"""Reusable table operators built on DataFrame primitives."""

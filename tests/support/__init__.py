"""Test helpers: synthetic exports, brute-force reference implementations and result comparison."""

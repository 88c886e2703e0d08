"""Test suite for streamtable."""

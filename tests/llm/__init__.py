"""Tests for the corpus operators. All text generated by these tests is synthetic."""

import pytest

pytest.register_assert_rewrite("tests.llm.support")

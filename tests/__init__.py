"""Library test suite. Shared input tables are read from the ``TEST_DATA_DIR`` directory."""

import pytest

pytest.register_assert_rewrite("tests.support")

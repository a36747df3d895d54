"""Shared test utilities: synthetic inputs, reference implementations and comparison helpers."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")

"""Shared corpus directory fixture for the LLM tests."""

import os

import pytest


@pytest.fixture(scope="session")
def corpus():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"

"""Where the test tables live: TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1 and odd."""

import os

DATA_DIR = os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)

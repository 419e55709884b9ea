import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from carelake.session import local_session

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ["clinics", "staff", "patients", "statuses", "appointments", "diagnosis_types",
          "cases", "prescriptions"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="carelake-test-")
    s = local_session(8, "carelake-tests", spark_checkpoint_dir=ckpt)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_root():
    return f"{DATA_DIR}/sf0.001"


@pytest.fixture(scope="session")
def mid_root():
    return f"{DATA_DIR}/sf0.01"

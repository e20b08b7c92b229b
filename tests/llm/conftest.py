import io
import pickle
import sys
from unittest import mock

import pytest
from pyspark.serializers import CloudPickleSerializer


class ExecutorUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        return (
            mock.Mock
            if module.endswith(".broadcast")
            else super().find_class(module, name)
        )


@pytest.fixture(autouse=True)
def task_code_loads_without_the_package(monkeypatch):
    """Check that tasks unpickle without shelfcast, which local workers can import but cluster executors may lack."""
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, task):
        payload = original_dumps(serializer, task)
        with mock.patch.dict(
            sys.modules,
            {name: None for name in sys.modules if name.startswith("shelfcast")},
        ):
            ExecutorUnpickler(io.BytesIO(payload)).load()
        return payload

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)

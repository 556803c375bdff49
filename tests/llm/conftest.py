from io import BytesIO
from types import FunctionType

import pytest
from pyspark import cloudpickle


class _SelfContainedPickler(cloudpickle.Pickler):
    def reducer_override(self, value):
        reduced = super().reducer_override(value)
        if reduced is NotImplemented and isinstance(value, type | FunctionType):
            assert not value.__module__.startswith(
                "swipeworks"
            ), f"a task would import {value}"
        return reduced


@pytest.fixture(autouse=True)
def executors_lack_this_package(monkeypatch):
    """Fail if a pickled task would need to import `swipeworks` on an executor.

    Local workers can import the package, which would otherwise hide the dependency.
    """

    def dumps(value, protocol=None):
        buffer = BytesIO()
        _SelfContainedPickler(buffer, protocol).dump(value)
        return buffer.getvalue()

    monkeypatch.setattr(cloudpickle, "dumps", dumps)

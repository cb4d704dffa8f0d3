import re

import pytest
from pyspark.serializers import CloudPickleSerializer


@pytest.fixture(autouse=True)
def self_contained_tasks(monkeypatch):
    """Assert that pickled tasks reference no library modules outside `lapledger.llm`.

    Only that package is shipped to the executors with a task.
    """
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, task):
        pickled = original_dumps(serializer, task)
        assert not re.findall(rb"lapledger\.(?!llm)\w+", pickled)
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)

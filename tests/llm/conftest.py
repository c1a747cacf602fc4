import pytest

from tests.llm.corpus import make_edge_case_documents, write_documents
from tests.support import get_test_data_dir


@pytest.fixture(scope="session", params=["given", "odd", "empty"])
def corpus_dir(request, tmp_path_factory) -> str:
    """Return an input directory with the provided corpus, an edge-case corpus or an empty one."""
    if request.param == "given":
        return get_test_data_dir("sf0.01")
    documents = make_edge_case_documents() if request.param == "odd" else []
    return write_documents(tmp_path_factory.mktemp(request.param), documents)


@pytest.fixture
def as_if_skewed(configure, monkeypatch):
    """Force skew handling on small groups, and spread every table over several partitions."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    monkeypatch.setattr("shelfcast.llm.groups.LANE_ROWS", 2)

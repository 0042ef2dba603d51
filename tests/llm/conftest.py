import pytest

from chartloom import configure
from chartloom.llm import parcels


@pytest.fixture
def crowded_spark(spark, monkeypatch):
    """Return a session with tiny Arrow batches and a low element limit that forces frequent early route flushes."""
    monkeypatch.setattr(parcels, "ELEMENTS_AT_ONCE", 50)
    session = configure(spark.newSession())
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    return session


@pytest.fixture
def relayed_routes(monkeypatch):
    """Force the routing used for very large corpora: multiple routes per task, reached through relays."""
    monkeypatch.setattr(
        parcels.Routes,
        "for_texts",
        lambda texts: parcels.Routes(count=50, n_tasks=6, width=17),
    )

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import make_document_table, make_edge_case_documents
from tests.support import get_sample_store_path, settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield


@pytest.fixture(scope="package")
def corpus_stores(tmp_path_factory) -> dict[str, str]:
    stores = {"sample": get_sample_store_path("sf0.001")}
    for name, rows in (("odd", make_edge_case_documents()), ("empty", [])):
        stores[name] = str(tmp_path_factory.mktemp(name))
        pq.write_table(make_document_table(rows), f"{stores[name]}/documents.parquet")
    return stores

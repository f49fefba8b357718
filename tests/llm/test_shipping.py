"""Serialization tests: Python UDFs must run on executors without the library installed."""

import subprocess
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from scorekeep.llm import minhash, queries, secrets, toxicity
from scorekeep.llm.embeddings import CosineLSH
from scorekeep.llm.fingerprints import EditEmbedding
from tests.llm.support import documents

LOAD_WITHOUT_LIBRARY = """
import pickle, sys
from pyspark.core import broadcast
sys.modules["scorekeep"] = None
broadcast._from_id = int
pickle.load(sys.stdin.buffer)
"""


def test_udfs_deserialize_without_library_installed(spark, monkeypatch):
    task_functions = [minhash.JaccardCriterion().sketch, CosineLSH().close_pairs]
    arrow_udf = F.arrow_udf

    def record_udf(function, return_type):
        task_functions.append(function)
        return arrow_udf(function, return_type)

    monkeypatch.setattr(F, "arrow_udf", record_udf)
    df = documents(spark, [])
    queries.compute_token_digests(df)
    secrets.redact_secrets(df)
    toxicity.score_toxicity(df, toxicity.ToxicityModel({}))
    EditEmbedding().fingerprint(col("text"))
    command = [sys.executable, "-c", LOAD_WITHOUT_LIBRARY]
    subprocess.run(command, input=cloudpickle.dumps(task_functions), check=True)

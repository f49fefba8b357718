"""Small synthetic test corpora and reference implementations of the operators."""

import random
from itertools import combinations

import pyarrow as pa
from pyspark.sql.functions import create_map, lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row _salt key rank first copy digest content component_id kept found document spans cut "
    "score size offset origin stretch taken weight block cell part"
).split()


def generate_text(seed, num_words, vocabulary=5000):
    """Generate sentences of random synthetic words."""
    rng, words = random.Random(seed), []
    for position in range(1, num_words + 1):
        word_rng = random.Random(rng.randrange(vocabulary))
        word = "".join(
            word_rng.choices("abcdefghijklmnopqrstuvwxyzé", k=word_rng.randint(2, 9))
        )
        words.append(word + "." * (position % 10 == 0 or position == num_words))
    return " ".join(words)


def perturb_words(text, seed, num_changes):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, rows):
    """Create a documents DataFrame from `(doc_id, text)` or `(doc_id, text, source)` tuples."""
    records = [
        dict(
            zip(("doc_id", "text", "source"), row),
            n_chars=len(row[1]) if row[1] else None,
        )
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def with_conflicting_columns(df):
    """Add columns whose names collide with those used by the operators.

    Also add a map column, which cannot be sorted or hashed, under a name that requires quoting.
    """
    extra_columns = {name: lit("mine") for name in CONFLICTING_COLUMNS}
    return df.withColumns(extra_columns | {"my tags": create_map(lit(1), lit(2))})


def preserves_conflicting_columns(rows):
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def components(ids, is_linked):
    """Map each ID to the smallest ID in its connected component by checking all pairs."""
    labels = {key: key for key in ids}
    for left, right in combinations(labels, 2):
        if labels[left] != labels[right] and is_linked(left, right):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    return labels


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, left in enumerate(source, 1):
        diagonal, row[0] = row[0], i
        for j, right in enumerate(target, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (left != right)
            )
    return row[-1]


def capture_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out

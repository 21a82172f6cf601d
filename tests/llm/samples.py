"""Small test corpora and shared helpers. All text is synthetic."""

import random

from tierflow.session import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "İÉ no\xa0break\u2003space \x1c\x85 😀 \x00 end.",
    "same same same same same",
    "A first line.\r\n\r\nA second! Is it?\n\n\n  Yes.\n",
]
# Column names used by the operators themselves, for testing name collisions.
CONFLICTING_COLUMNS = (
    "id row node key count size shard slot score rank doc word c0 _key _salt _piece _value "
    "component_id fingerprint token_ids target served payload digest host cell vector"
).split()


def frame(spark, rows, schema: str):
    columns = [field.split()[0] for field in schema.split(", ")]
    return create_small_df(spark, (dict(zip(columns, row)) for row in rows), schema)


def documents(spark, texts):
    return frame(
        spark,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS))


def generate_text(seed: int, num_words: int, vocabulary: int = 300) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

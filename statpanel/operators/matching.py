"""Fuzzy-match texts to reference names within edit distance 1, using an equi-join.

Two texts differ by one substitution if they share the prefix and suffix around some character. Each
reference name is therefore indexed by all such (prefix, suffix) pairs and by its full text, and each
input text generates the join keys for one insertion, deletion or substitution. Every shared key is
a true match, so there are no candidates to verify, and the index can be deduplicated to one name
per key before the join, however many names are similar.

The cost per text is quadratic in its length. Both sides are therefore prefiltered to lengths within
one character of a length on the other side, which never drops a match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    length,
    lower,
    md5,
    regexp_replace,
    struct,
    trim,
    unhex,
)

from statpanel.functions.columns import column
from statpanel.operators.combine import join_lookup
from statpanel.storage.workspace import checkpoint


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, collapse each run of whitespace to one space, and trim it."""
    return trim(regexp_replace(lower(column(text)), r"\p{IsWhite_Space}+", " "))


def _generate_edit_keys(texts: DataFrame, edits: list[tuple[str, int]]) -> DataFrame:
    """Generate an ``id``, join key and distance for each edit at each position of ``plain``.

    An edit is a SQL expression over ``head`` and ``tail`` that is null where it does not apply. A
    newline is the wildcard, since normalized text contains none. Keys are fixed-size hashes.
    """
    stack_args = ", ".join(f"{edit}, {distance}" for edit, distance in edits)
    return (
        texts.selectExpr("id", "plain", "explode(sequence(0, length(plain))) AS cut")
        .selectExpr("id", "left(plain, cut) AS head", "substr(plain, cut + 1) AS tail")
        .selectExpr("id", f"stack({len(edits)}, {stack_args}) AS (variant, distance)")
        .filter("variant IS NOT NULL")
        .selectExpr("id", "unhex(md5(variant)) AS key", "distance")
    )


_NO_EDIT_SQL = "if(head = '', tail, NULL)"
_SUBSTITUTION_SQL = r"if(tail != '', head || '\n' || substr(tail, 2), NULL)"
_INSERTION_SQL = r"head || '\n' || tail"
_DELETION_SQL = "if(tail != '', head || substr(tail, 2), NULL)"


def _prepare_texts(texts: DataFrame) -> DataFrame:
    normalized = (
        texts.toDF("text")
        .dropna()
        .distinct()
        .withColumn("plain", normalize_text("text"))
    )
    return checkpoint(normalized.withColumn("length", length("plain")))


def _filter_by_similar_length(texts: DataFrame, other_texts: DataFrame) -> DataFrame:
    lengths = other_texts.selectExpr(
        "explode(sequence(length - 1, length + 1)) AS length"
    ).distinct()
    return join_lookup(texts, lengths, "length", how="left_semi")


def match_within_one_edit(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Return each distinct ``text`` with its closest name (``match``) and ``distance`` (0 or 1).

    Both inputs have one column, and nulls are ignored. Case and whitespace are normalized before
    matching. Ties go to the name that sorts first. Unmatched texts are kept, with null results.
    """
    # Texts are identified by hash. Names are their own id because ties are broken by name.
    texts = _prepare_texts(texts).withColumn("id", unhex(md5("text")))
    names = _prepare_texts(names).withColumnRenamed("text", "id")
    name_keys = _generate_edit_keys(
        _filter_by_similar_length(names, texts),
        [(_NO_EDIT_SQL, 0), (_SUBSTITUTION_SQL, 1)],
    )
    best_names = name_keys.groupBy("key").agg(F.min("id").alias("match"))
    edits = [
        (_NO_EDIT_SQL, 0),
        (_SUBSTITUTION_SQL, 1),
        (_INSERTION_SQL, 1),
        (_DELETION_SQL, 1),
    ]
    matches = join_lookup(
        _generate_edit_keys(_filter_by_similar_length(texts, names), edits),
        best_names,
        "key",
    )
    best_matches = matches.groupBy("id").agg(
        F.min(struct("distance", "match")).alias("best")
    )
    return texts.join(best_matches, "id", "left").select(
        "text", "best.match", "best.distance"
    )

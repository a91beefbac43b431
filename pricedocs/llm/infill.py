"""Fill-in-middle training texts: a document's middle moves behind its prefix and suffix.

Both cuts lie between lines. Which lines they are follows from a digest of the document's
id, so every run cuts alike. An indexable skip list over the lines finds them: each link of
an express lane knows how many lines and how many code points it spans, and adding up the
links on the way down gives a cut's exact place in the text.

Null texts count as empty, and an empty text stays as it is. So does one that already holds
a marker, because it could not be rebuilt. Repeated rows are cut alike, a null id like the empty
id, and an empty table gives an empty table. Other columns pass through ``with_middle_last``;
those with the names of its own columns are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedocs.llm.batches import prepare_session

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Links of one lane that a link of the next lane spans.
SPAN = 8


class LineIndex:
    """An indexable skip list over the lines of one text.

    Lane 0 has a link for each line, and each further lane one for ``SPAN`` links of the
    lane under it. A link is held as its two widths, lines and code points.
    """

    def __init__(self, text: str):
        lines = [len(line) + 1 for line in text.split("\n")]
        lines[-1] -= 1
        if not lines[-1]:
            lines.pop()
        self.lanes = [([1] * len(lines), lines)]
        while len(self.lanes[-1][0]) > SPAN:
            self.lanes.append(tuple(
                [sum(widths[i:i + SPAN]) for i in range(0, len(widths), SPAN)] for widths in self.lanes[-1]))

    def __len__(self) -> int:
        return len(self.lanes[0][0])

    def code_points(self, rank: int) -> int:
        """Code points of the first ``rank`` lines."""
        lines = chars = link = 0
        for line_widths, char_widths in reversed(self.lanes):
            link *= SPAN
            while link < len(line_widths) and lines + line_widths[link] <= rank:
                lines += line_widths[link]
                chars += char_widths[link]
                link += 1
        return chars


def _cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, firsts, seconds in batches:
        rows = []
        for text, first, second in zip(texts, firsts, seconds):
            index = LineIndex(text)
            ranks = sorted((first % (len(index) + 1), second % (len(index) + 1)))
            start, end = map(index.code_points, ranks)
            rows.append((len(index), start, end - start))
        yield pd.DataFrame(rows, columns=["n", "prefix_chars", "middle_chars"])


def _draw(digest: Column, number: int) -> Column:
    """The ``number``-th group of eight hexadecimal digits as an unsigned integer."""
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def with_middle_last(docs: DataFrame, percent: int = 100, suffix_first_percent: int = 50,
                     seed: int = 7) -> DataFrame:
    """``docs`` with the rearranged text in ``output``.

    ``form`` says how it was built: "plain" (the text itself), "psm" (prefix, suffix, middle)
    or "spm" (suffix, prefix, middle). ``n`` counts lines; ``prefix_chars`` and ``middle_chars``
    count code points and are null for plain texts. ``percent`` of the texts are
    rearranged, ``suffix_first_percent`` of those with the suffix first.
    """
    text = F.coalesce("text", F.lit(""))
    identity = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), identity).cast("binary"), 256)
    plain = ((text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
             | (_draw(digest, 2) % 100 >= percent))
    cuts = F.pandas_udf(_cuts, "n long, prefix_chars long, middle_chars long")
    form = (F.when(plain, "plain")
            .when(_draw(digest, 3) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    own = ["n", "form", "prefix_chars", "middle_chars", "output"]
    kept = [c for c in docs.columns if c.lower() not in own]
    cut = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), text.alias("whole"),
                      form.alias("form"), cuts(text, _draw(digest, 0), _draw(digest, 1)).alias("cut"))
    whole, start, length = F.col("whole"), F.col("cut.prefix_chars"), F.col("cut.middle_chars")
    prefix = F.concat(F.lit(PREFIX), F.substring(whole, F.lit(1), start))
    middle = F.concat(F.lit(MIDDLE), F.substring(whole, start + 1, length))
    suffix = F.concat(F.lit(SUFFIX), F.substring(whole, start + length + 1, F.length(whole)))
    rearranged = F.col("form") != "plain"
    return cut.select(
        "row.*", "cut.n", "form", F.when(rearranged, start).alias("prefix_chars"),
        F.when(rearranged, length).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(whole).alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``with_middle_last`` rearranged, from its output and form alone."""
    def between(left: str, right: str) -> Column:
        start = F.locate(left, output) + len(left)
        return F.substring(output, start, F.locate(right, output) - start)

    middle = F.substring(output, F.locate(MIDDLE, output) + len(MIDDLE), F.length(output))
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(output))


def document_infills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each document is rearranged, with digests of the result and of the text rebuilt from it."""
    prepare_session(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    output = F.col("output")
    return with_middle_last(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(output.cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(output, F.col("form")).cast("binary"), 256).alias("restored_sha256"))

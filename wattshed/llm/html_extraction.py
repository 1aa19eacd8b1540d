"""Main text extraction for web pages, using a conditional random field (CRF) over their leaf blocks.

Parsing, feature extraction and block labelling run in a single map over the rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.llm.columns import batched_udf, sanitize_text
from wattshed.llm.crf import EXAMPLE_TYPE, LinearChainCRF, fit_crf
from wattshed.llm.html_blocks import extract_blocks

MAX_TRAINING_PAGES = 1_200


def fit_block_model(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> LinearChainCRF:
    """Train on up to ``max_pages`` pages (``html``, ``main_text``), sampled by lowest hash after dropping nulls.

    A block is labelled as content if it matches a line of ``main_text``. ``page_layouts.generate_synthetic_pages``
    produces training pages, which can be used alone or combined with hand-labelled ones.
    """

    def build_example(html: str, main_text: str) -> list[tuple[list[str], bool]]:
        content_lines = {" ".join(line.split()) for line in main_text.split("\n")}
        return [
            (features, text in content_lines) for text, features in extract_blocks(html)
        ]

    sample = (
        labelled_pages.select("html", "main_text")
        .dropna()
        .orderBy(F.xxhash64("html"))
        .limit(max_pages)
    )
    examples = batched_udf(build_example, EXAMPLE_TYPE)(
        sanitize_text("html"), sanitize_text("main_text")
    )
    return fit_crf(sample.select(examples), 4 * max_pages)


def extract_page_text(html: str, model: LinearChainCRF) -> str:
    """Return the content blocks of a page in document order, one per line."""
    blocks = extract_blocks(html)
    labels = model.decode(features for _, features in blocks)
    return "\n".join(
        text for (text, _), is_content in zip(blocks, labels) if is_content
    )


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add or replace the ``text`` column with the main text extracted from each full ``html`` page.

    The text is empty if the page is null, empty or has no content. Malformed HTML is parsed on a best-effort basis.
    Rows are processed independently, without deduplication.
    """
    return pages.withColumn(
        "text",
        batched_udf(lambda html: extract_page_text(html, model), "string")(
            sanitize_text("html")
        ),
    )

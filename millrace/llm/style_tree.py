"""Detect a host's template boilerplate with a site style tree.

Based on Yi, Liu and Li, "Eliminating noisy information in web pages for data mining", 2003. Outlines are merged
by container key. A node with the same layout and text on many pages is boilerplate, and one that varies is content.
Both kinds of variation are measured by entropy, from counts aggregated map-side, so no host is collected in one task.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from types import SimpleNamespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.page_outline import ContainerKind
from millrace.operators.skew import lookup
from millrace.sources.scratch import materialize

# Decay factor, per additional style, for the fraction of a node's importance that comes from its subtree.
ATTENUATION = 0.9
# A subtree is noise below this fraction of the importance of the site's highest-weight text. Containers named by the
# template have a higher threshold, so that an advert is detected even if it rotates with a few others.
NOISE_THRESHOLD = 0.5
NAMED_NOISE_THRESHOLD = 0.75
# Minimum weight of a sibling, as a fraction of the article body's weight, that suggests it continues the body.
PART_WEIGHT = 0.4
# Weight multipliers used in body selection, for text inside an article element or next to a headline.
ARTICLE_BONUS = 8
HEADLINE_BONUS = 3


def build_site_style_tree(outlines: DataFrame) -> DataFrame:
    """Aggregate outlines (``site``, ``nodes``, ``styles``, ``contents``) into one row per node ``key`` of each site.

    - ``presentation``: the entropy of the node's ``n_styles`` layouts, from 0 (always the same) to 1;
    - ``content``: 1 minus the length-weighted mean entropy of its blocks' distribution across pages;
    - ``weight``: its characters per page, multiplied by ``content``;
    - ``site_content``: the ``content`` of the site's highest-weight node, used as the baseline for the others.
    """
    styles = outlines.selectExpr(
        "site", "inline(arrays_zip(nodes, styles))"
    ).selectExpr("site", "nodes.key", "styles")
    presentation = (
        styles.groupBy("site", "key", "styles")
        .agg(F.count("*").alias("n"))
        .groupBy("site", "key")
        .agg(
            F.expr("sum(n) AS pages"),
            F.expr("count(*) AS n_styles"),
            F.expr(
                "IF(sum(n) = 1, 1D, 1 - sum(n * ln(n)) / (sum(n) * ln(sum(n)))) AS presentation"
            ),
        )
    )
    content_entropy = (
        outlines.selectExpr("inline(contents)")
        .groupBy("key", "feature")
        .agg(F.expr("count(*) AS n"), F.expr("sum(chars) AS chars"))
        .groupBy("key")
        .agg(
            F.expr("sum(chars) AS chars"),
            F.expr("sum(chars * ln(n)) / sum(chars) AS entropy"),
        )
    )
    # Add-one smoothing on the page count prevents two pages that match by chance from being conclusive.
    nodes = materialize(
        presentation.join(content_entropy, "key", "left")
        .withColumn("content", F.expr("coalesce(1 - entropy / ln(pages + 1), 0)"))
        .withColumn("weight", F.expr("coalesce(chars, 0) * content / pages"))
    )
    baselines = nodes.groupBy("site").agg(
        F.expr("max(struct(weight * pages * content, content)).content AS site_content")
    )
    node_stats = lookup(nodes, materialize(baselines), ["site"], spread_by="key")
    return node_stats.select(
        "key", "presentation", "n_styles", "content", "weight", "site_content"
    )


class Layout:
    """The containers of one outline in page order, with their style tree statistics. Sets hold container indices."""

    def __init__(self, nodes: list[dict]):
        self._nodes = [SimpleNamespace(**node) for node in nodes]
        self._furniture = self._below(self._of_kind(ContainerKind.FURNITURE))
        self._in_articles = self._below(self._of_kind(ContainerKind.ARTICLE))
        self._texts = {
            idx for idx, node in enumerate(self._nodes) if node.has_text
        } - self._furniture
        importance = self._composite_importance()
        thresholds = [
            (NAMED_NOISE_THRESHOLD if node.is_named else NOISE_THRESHOLD)
            * node.site_content
            for node in self._nodes
        ]
        # A node can have important descendants while its own text is boilerplate, such as a bare copyright line.
        boilerplate = {
            idx
            for idx, node in enumerate(self._nodes)
            if node.content < NOISE_THRESHOLD**2 * node.site_content
        }
        self._meaningful = {
            idx
            for idx in self._texts - boilerplate
            if importance[idx] >= thresholds[idx]
        }
        self._headlines = self._meaningful & self._of_kind(ContainerKind.HEADLINE)

    def mask(self) -> bytes:
        """Return one byte per container: 1 if it is in the main content subtree and is not noise."""
        main_content = self._main_text() if self._meaningful else ()
        return bytes(idx in main_content for idx in range(len(self._nodes)))

    def _main_text(self) -> set[int]:
        body_idx = self._body()
        if body_idx in self._in_articles:
            subtree = self._below(
                [
                    min(
                        self._of_kind(ContainerKind.ARTICLE).intersection(
                            self._path(body_idx)
                        )
                    )
                ]
            )
            # Always keep an article's headline, even if it is inside the header or repeated on other pages.
            always_keep = set(
                sorted(subtree & self._of_kind(ContainerKind.HEADLINE))[:1]
            )
        else:
            parts = self._parts(body_idx)
            start_idx = max(
                (idx for idx in self._headlines if idx < min(parts)), default=min(parts)
            )
            subtree = self._below(parts).union(range(start_idx, max(parts)))
            always_keep = set()
        # Table cells and list items in an article are too short for their entropy to be reliable.
        listings = (
            self._below([body_idx]) & self._of_kind(ContainerKind.LISTING) & self._texts
        )
        return (
            subtree & self._meaningful
            | always_keep
            | {idx for idx in listings if not self._nodes[idx].is_named}
        )

    def _composite_importance(self) -> list[float]:
        """Blend each node's presentation with the weighted importance of its text and children, bottom-up."""
        weights = [node.weight * node.has_text for node in self._nodes]
        weighted_sums = [
            weight * node.content for weight, node in zip(weights, self._nodes)
        ]
        importance = [0.0] * len(self._nodes)
        for idx, node in reversed(list(enumerate(self._nodes))):
            if weights[idx] and idx not in self._furniture:
                subtree_share = ATTENUATION ** (node.n_styles - 1)
                blended = (
                    1 - subtree_share
                ) * node.presentation + subtree_share * weighted_sums[idx] / weights[
                    idx
                ]
                # Entropy is normalised by the page count, so on a large site even a varied layout scores low.
                importance[idx] = max(blended, node.content)
                if idx:
                    weights[node.parent] += weights[idx]
                    weighted_sums[node.parent] += weights[idx] * importance[idx]
        return importance

    def _body(self) -> int:
        """Return the highest-weight text node. Same-shape leaf siblings are paragraphs, so their weights are summed."""
        group_keys = {
            idx: (node.parent, node.shape) if node.is_leaf else idx
            for idx, node in enumerate(self._nodes)
        }
        group_weights = Counter()
        for idx in self._meaningful:
            group_weights[group_keys[idx]] += self._nodes[idx].weight
        headline_parents = {self._nodes[idx].parent for idx in self._headlines}

        def score_candidate(idx: int) -> tuple[float, float]:
            bonus = ARTICLE_BONUS if idx in self._in_articles else 1
            bonus *= (
                HEADLINE_BONUS
                if headline_parents & {idx, self._nodes[idx].parent}
                else 1
            )
            return bonus * group_weights[group_keys[idx]], self._nodes[idx].weight

        return max(sorted(self._meaningful), key=score_candidate)

    def _parts(self, body_idx: int) -> set[int]:
        """Return the indices of the body and the containers that continue it."""
        body = self._nodes[body_idx]
        headline_parents = {self._nodes[idx].parent for idx in self._headlines}

        def is_continuation(node: SimpleNamespace) -> bool:
            has_same_shape = node.shape == body.shape
            is_sibling = node.parent == body.parent
            if has_same_shape and (body.is_named or is_sibling and body.is_leaf):
                return True
            # A body with its own headline is self-contained, so its siblings are separate content.
            if not is_sibling or body_idx in headline_parents:
                return False
            signals = [
                has_same_shape,
                body.parent in headline_parents,
                node.weight >= PART_WEIGHT * body.weight,
            ]
            return sum(signals) >= 2

        return {body_idx} | {
            idx for idx in self._meaningful if is_continuation(self._nodes[idx])
        }

    def _of_kind(self, kind: ContainerKind) -> set[int]:
        return {idx for idx, node in enumerate(self._nodes) if node.kind == kind}

    def _below(self, roots: Iterable[int]) -> set[int]:
        """Return ``roots`` and all their descendants. Parents precede their children, so one pass is enough."""
        subtree = set(roots)
        for idx, node in enumerate(self._nodes):
            if node.parent in subtree:
                subtree.add(idx)
        return subtree

    def _path(self, idx: int) -> Iterator[int]:
        while idx >= 0:
            yield idx
            idx = self._nodes[idx].parent

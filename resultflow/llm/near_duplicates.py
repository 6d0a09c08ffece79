"""Link near-duplicate documents by a chosen-path similarity join on word shingles."""

from __future__ import annotations

import itertools
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resultflow.llm.components import connected_components
from resultflow.llm.frames import stored
from resultflow.llm.shingles import min_hashes, scramble, shingle_sets
from resultflow.operators.joins import join_file_frame

TOKENS = 24          # minwise tokens kept per document, from which the paths choose
TREES = 8            # independent trees; each finds a pair at the threshold with chance of about 2 in 3
DEPTH = 2            # tokens that documents must share before their node is looked at
NODE_WORK = 200_000_000  # members times shingles of a node that is compared in one piece
BLOCK_HUBS = 48      # documents of a node that are compared with all its blocks
PIECE = 2000         # members of a node whose tokens are compared all with all
PLACES = 8           # tokens by which larger nodes are cut into pieces for that
MISSED = 1e-5        # chance for a pair at the threshold to have fewer equal tokens than are asked for


def _signatures(shingle_size: int):
    seeds = np.random.default_rng(7).integers(1, 2**63, TOKENS, dtype=np.uint64)

    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                shingles, offsets = shingle_sets(part.column("text"), shingle_size)
                counts = np.diff(offsets)
                whole = [np.bitwise_xor.reduce(shingles * np.uint64(0x9FB21C651E98DF25) >> np.uint64(1))
                         if n else 0 for n, shingles in zip(counts, np.split(shingles, offsets[1:-1]))]
                total = np.add.reduceat(np.append(shingles, np.uint64(0)), offsets[:-1]) if len(part) else np.zeros(0, np.uint64)
                tokens = (min_hashes(shingles, offsets, seeds) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_hash"), pa.array(counts, pa.int64()), pa.array(np.array(whole, np.uint64).view(np.int64)),
                     pa.array(total.astype(np.uint64).view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.arange(0, tokens.size + 1, TOKENS), pa.int32()), pa.array(tokens.ravel()))],
                    names=["doc_id", "text_hash", "n_shingles", "set_a", "set_b", "tokens"])
    return run


def _sets(shingle_size: int):
    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                shingles, offsets = shingle_sets(part.column("text"), shingle_size)
                data = pa.py_buffer(shingles.tobytes())
                sets = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(offsets * 8), data])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("crowded"), part.column("places"), sets.cast(pa.binary())],
                                                 names=["doc_id", "crowded", "places", "shingles"])
    return run


def _branch(nodes: DataFrame, similarity: float) -> DataFrame:
    """Send each document of a node on to the node's children.

    The node's hash chooses one token place, or sometimes two, so that documents
    as similar as the threshold share one child on average; documents with the
    same token there meet again in the child.
    """
    second = F.pmod(F.xxhash64("node", F.lit("second")), F.lit(1000)) < int(1000 * (1 / similarity - 1))
    place = lambda name: F.pmod(F.xxhash64("node", F.lit(name)), F.lit(TOKENS)).cast("int") + 1
    places = F.array_distinct(F.when(second, F.array(place("a"), place("b"))).otherwise(F.array(place("a"))))
    return (nodes.withColumn("place", F.explode(places))
            .withColumn("node", F.xxhash64("node", "place", F.element_at("tokens", F.col("place")))).drop("place"))


def least_equal_tokens(similarity: float) -> int:
    """How many of the tokens two documents at the threshold have in common, but for a chance of ``MISSED``."""
    chance = 0.0
    for count in range(TOKENS + 1):
        chance += comb(TOKENS, count) * similarity**count * (1 - similarity)**(TOKENS - count)
        if chance > MISSED:
            return count


def _connected(pieces: np.ndarray, sketches: np.ndarray, least: int) -> np.ndarray:
    """For each row the first row that it hangs together with through rows of its piece with ``least`` equal tokens."""
    first = np.arange(len(pieces))
    at = np.arange(len(pieces))
    for step in range(1, PIECE):
        at = at[at < len(pieces) - step]
        at = at[pieces[at] == pieces[at + step]]
        if not len(at):
            break
        one = at[first[at] != first[at + step]]
        one = one[np.count_nonzero(sketches[one] == sketches[one + step], axis=1) >= least]
        other = one + step
        while len(one):
            np.minimum.at(first, np.maximum(first[one], first[other]), np.minimum(first[one], first[other]))
            while (first[first] != first).any():
                first = first[first]
            apart = first[one] != first[other]
            one, other = one[apart], other[apart]
    return first


def _with_partners(least: int):
    """The groups of a piece's members that hang together by their tokens; pieces arrive sorted.

    A group is named after its members, so that one found again in another tree is the same.
    """
    def groups(rows, pieces):
        sketches = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(-1, TOKENS)
        first = _connected(pieces, sketches, least)
        names = np.zeros(len(first), np.uint64)
        np.add.at(names, first, scramble(rows.column("doc_id").to_numpy().view(np.uint64) + np.uint64(1)))
        several = np.bincount(first, minlength=len(first))[first] > 1
        named = rows.select(["doc_id", "n_shingles"]).add_column(0, "node", pa.array(names[first].view(np.int64)))
        return named.filter(pa.array(several))

    def run(batches):
        waiting = None
        for batch in itertools.chain(batches, [None]):
            rows = waiting if batch is None else batch if waiting is None else pa.concat_batches([waiting, batch])
            if rows is None or not len(rows):
                continue
            pieces = rows.column("piece").to_numpy()
            whole = len(rows) if batch is None else int(np.searchsorted(pieces, pieces[-1]))
            waiting = rows.slice(whole)
            if whole:
                yield groups(rows.slice(0, whole), pieces[:whole])
    return run


def _promising(nodes: DataFrame, least: int) -> DataFrame:
    """Nodes of documents that may be similar, judged by their tokens alone.

    So full sets are only sent for documents that have a likely partner, not for all that share a passage,
    and once for partners that meet in several trees.  A node with very many members is cut into pieces by several of its tokens; in pieces that are
    still large nearly all are alike, and all of their members stay.
    """
    def with_sizes(rows, key):
        counts = rows.groupBy(key).agg(F.count("*").alias("members")).where("members > 1")
        return rows.join(counts, key)

    sketch = F.to_binary(F.array_join(F.transform("tokens", lambda t: F.lpad(F.hex(t.bitwiseAND(F.lit(255))), 2, "0")), ""), F.lit("hex"))
    nodes = stored(with_sizes(nodes.select("node", "doc_id", "n_shingles", sketch.alias("sketch")), "node"), "nodes")
    columns = ["node", "piece", "doc_id", "n_shingles", "sketch"]
    place = F.pmod(F.xxhash64("node"), F.lit(TOKENS // PLACES)) + 1
    tokens = [F.substring("sketch", (place + i * (TOKENS // PLACES)).cast("int"), F.lit(1)) for i in range(PLACES)]
    cut = nodes.where(F.col("members") > PIECE).drop("members").withColumn(
        "piece", F.explode(F.array(*[F.xxhash64("node", F.lit(i), token) for i, token in enumerate(tokens)])))
    cut = with_sizes(cut, "piece")
    compared = nodes.where(F.col("members") <= PIECE).withColumn("piece", F.col("node")).select(*columns).union(
        cut.where(F.col("members") <= PIECE).select(*columns))
    found = compared.repartition("piece").sortWithinPartitions("piece").mapInArrow(_with_partners(least), "node long, doc_id long, n_shingles long")
    return found.union(cut.where(F.col("members") > PIECE).select("piece", "doc_id", "n_shingles")).distinct()


def linked_members(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all members of a node that are connected through similar members.

    One member after the other is compared with every member it isn't yet
    connected with.  That may end once all members not yet compared hang
    together, as no further link could connect anything new.  So a node of many
    near copies takes few comparisons, and one of strangers is compared in full.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    group = np.arange(count)
    waiting = np.ones(count, bool)
    links = []
    values = owners = None
    if count > 2:
        values, owners = np.concatenate(sets), np.repeat(np.arange(count), sizes)
    while True:
        open_groups, members = np.unique(group[waiting], return_counts=True)
        if len(open_groups) < 2:
            return links
        rarest = open_groups[np.argmin(members)]
        one = int(np.flatnonzero(waiting & (group == rarest))[0])
        waiting[one] = False
        if count == 2:
            shared = np.array([0, len(np.intersect1d(sets[0], sets[1], assume_unique=True))])[[one, 1 - one]]
        else:
            own = sets[one]
            near = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
            shared = np.bincount(owners[near], minlength=count)
        similar = 100 * shared >= percent * (sizes + sizes[one] - shared)
        for other in np.flatnonzero(similar & (group != group[one])):
            if group[other] != group[one]:
                links.append((one, int(other)))
                group[group == group[other]] = group[one]


def _compare(percent: int):
    def run(batches):
        """Nodes arrive sorted; the last one of a batch may go on in the next."""
        node, ids, sets, found = None, [], [], []

        def close_node():
            found.extend((ids[a], ids[b]) for a, b in linked_members(sets, percent))

        for batch in batches:
            rows = zip(batch.column("node").to_pylist(), batch.column("block").to_pylist(),
                       batch.column("doc_id").to_pylist(), batch.column("shingles"))
            for at, block, doc_id, shingles in rows:
                if (at, block) != node:
                    close_node()
                    node, ids, sets = (at, block), [], []
                ids.append(doc_id)
                sets.append(np.frombuffer(shingles.as_buffer(), np.uint64))
            yield _links(found)
            found.clear()
        close_node()
        yield _links(found)
    return run


def _links(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([a for a, _ in found], pa.int64()), pa.array([b for _, b in found], pa.int64())],
                                      names=["a", "b"])


def _portions(members, load):
    """Into how many portions a node is dealt so that each can be compared in one piece."""
    return F.when(members == 2, 1).otherwise(F.ceil(F.sqrt(members * load / NODE_WORK))).cast("int")


def _nodes(texts: DataFrame, similarity: float) -> DataFrame:
    """The nodes of all trees: ``node, doc_id, block, crowded``.

    Nodes that would take too long to compare in one piece are crowded.  They are dealt into
    blocks, and some of their documents join every block and tie near copies together.
    """
    nodes = texts.withColumn("node", F.explode(F.array(*[F.xxhash64(F.lit(tree)) for tree in range(TREES)])))
    for _ in range(DEPTH):
        nodes = _branch(nodes, similarity)
    nodes = stored(_promising(nodes, least_equal_tokens(similarity)), "promising")
    sizes = stored(nodes.groupBy("node").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("load"))
                   .where("members > 1").withColumn("portions", _portions(F.col("members"), F.col("load"))), "nodes")
    draw = F.xxhash64("node", "doc_id")
    hub = F.pmod(draw, F.col("members")) < BLOCK_HUBS
    blocks = F.when(hub, F.sequence(F.lit(0), F.col("portions") - 1)).otherwise(F.array(F.pmod(F.xxhash64(draw), F.col("portions")).cast("int")))
    return nodes.join(sizes, "node").select("node", "doc_id", F.explode(blocks).alias("block"), (F.col("portions") > 1).alias("crowded"))


def _single_shingles(batches):
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            sets = [np.frombuffer(shingles.as_buffer(), np.int64) for shingles in part.column("shingles")]
            counts = [len(own) for own in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(np.repeat(np.arange(len(sets)), counts))),
                 pa.array(np.repeat(counts, counts)), pa.array(np.concatenate(sets))], names=["doc_id", "n_shingles", "shingle"])


def _sharing_rare_shingles(sets: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Nodes in which all similar pairs of the documents meet that aren't connected yet: ``node, doc_id, block``.

    With the shingles of all documents in one order, frequent ones last, two
    similar documents share one of their first: of n shingles, at least ``percent``
    are shared, so not all of the first n - percent * n + 1 can be missing in the other.
    What documents of one template have in common comes last and brings nobody together.
    Nodes too large for one piece are dealt into portions, and each two portions meet in a block.
    """
    single = stored(sets.mapInArrow(_single_shingles, "doc_id long, n_shingles long, shingle long"), "shingles")
    often = max(2, sets.count() // 1000)
    frequent = single.groupBy("shingle").agg(F.count("*").alias("uses")).where(F.col("uses") > often)
    order = Window.partitionBy("doc_id").orderBy(F.coalesce("uses", F.lit(0)), "shingle")
    first = (single.join(F.broadcast(frequent), "shingle", "left").withColumn("place", F.row_number().over(order))
             .where(F.col("place") <= F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1))
    first = stored(first.join(labels, "doc_id", "left").select(
        F.col("shingle").alias("node"), "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")), "first-shingles")
    open_nodes = (first.groupBy("node").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("load"),
                                            F.min("component").alias("least"), F.max("component").alias("most"))
                  .where("least < most").select("node", _portions(F.col("members"), F.col("load")).alias("portions")))
    own = F.pmod(F.xxhash64("doc_id"), F.col("portions")).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), F.col("portions") - 1), lambda other: F.least(own, other) * F.col("portions") + F.greatest(own, other))
    return first.join(open_nodes, "node").select("node", "doc_id", F.explode(blocks).alias("block"))


def _links_within(members: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect the similar documents of each node and block; members come with their ``shingles``."""
    return stored(members.select("node", "block", "doc_id", "shingles")
                  .repartition("node", "block").sortWithinPartitions("node", "block")
                  .mapInArrow(_compare(percent), "a long, b long"), "links")


def near_duplicates(docs: DataFrame, percent: int = 85, shingle_size: int = 5) -> DataFrame:
    """Groups of documents connected through pairs that share ``percent`` of their shingles or more.

    Texts with the same set of shingles are one from the start.  The others walk
    down independent random trees, each step sorting them by one of their
    minwise tokens; documents that reach the same node and have enough tokens in common are compared
    on their full sets.  A pair at a threshold of 80 % or more is met in at least one tree with a
    chance of over 99.9 %, a closer pair more surely; what is linked is always right.
    Documents that meet in nodes too crowded to compare all pairs are joined once
    more through their rarest shingles, which misses no pair.

    Returns one row per input row: ``doc_id, n_shingles, component_id`` (the
    smallest ``doc_id`` reachable) and ``kept`` (whether that is the row's own).
    Null and blank texts have no shingles and link with nothing; rows without a
    ``doc_id`` link only through the equality of their sets and are kept if none of the equal
    ones has an id; an empty table gives no rows.
    """
    return _grouped(docs, percent, shingle_size).drop("text_hash")


def _grouped(docs: DataFrame, percent: int, shingle_size: int = 5) -> DataFrame:
    """The rows of :func:`near_duplicates` with ``text_hash``, which tells rows with the same ``doc_id`` apart."""
    signed = stored(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        _signatures(shingle_size), "doc_id long, text_hash long, n_shingles long, set_a long, set_b long, tokens array<int>"), "signatures")
    key = ["n_shingles", "set_a", "set_b"]
    whole = signed.where("n_shingles > 0")
    # Each distinct set goes by its smallest doc_id; where several sets share that, the others get a number of their own.
    same_id = Window.partitionBy("first_id").orderBy(*key)
    classes = stored(whole.groupBy(*key).agg(F.min("doc_id").alias("first_id")).withColumn(
        "id", F.when(F.row_number().over(same_id) == 1, F.col("first_id")).otherwise(F.xxhash64("first_id", *key))), "classes")
    firsts = stored(whole.join(classes.where("first_id is not null").select(F.col("first_id").alias("doc_id"), "id", *key), ["doc_id", *key])
                    .dropDuplicates(["id"]).select(F.col("id").alias("doc_id"), F.col("doc_id").alias("own_id"), "text_hash", "n_shingles", "tokens"), "firsts")
    members = _nodes(firsts.select("doc_id", "n_shingles", "tokens"), percent / 100)
    # Each document carries the places where it is compared, so that its set needs no join to get there.
    wanted = stored(members.groupBy("doc_id").agg(F.max("crowded").alias("crowded"), F.collect_list(F.struct("node", "block")).alias("places"))
                    .join(firsts.select("doc_id", "own_id", "text_hash"), "doc_id"), "wanted")
    texts = docs.select(F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("text_hash"), "text")
    sets = stored(join_file_frame(texts, wanted, ["own_id", "text_hash"]).select("doc_id", "crowded", "places", "text")
                  .mapInArrow(_sets(shingle_size), "doc_id long, crowded boolean, places array<struct<node: long, block: int>>, shingles binary"), "sets")
    links = _links_within(sets.select("doc_id", "shingles", F.inline("places")), percent)
    labels = connected_components(links)
    crowd = sets.where("crowded").select("doc_id", "shingles")
    if not crowd.isEmpty():
        rest = _sharing_rare_shingles(crowd, labels.select(F.col("id").alias("doc_id"), "component"), percent)
        labels = connected_components(links.unionByName(_links_within(rest.join(crowd, "doc_id"), percent)))
    least = labels.join(classes.select("id", "first_id"), "id").groupBy("component").agg(F.min("first_id").alias("component_id"))
    labelled = classes.join(labels.join(least, "component").select("id", "component_id"), "id", "left").select(
        *key, F.coalesce("component_id", "first_id").alias("component_id"))
    grouped = signed.select("doc_id", "text_hash", *key).join(labelled, key, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "text_hash")


def one_per_group(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The documents with one of each group of near duplicates; columns are those of ``docs``.

    Of rows that share a ``doc_id`` only those with a text that is found elsewhere go.
    """
    dropped = _grouped(docs, percent).where("not kept and doc_id is not null").select("doc_id", "text_hash").distinct()
    return docs.join(dropped, (docs["doc_id"] == dropped["doc_id"]) & (F.xxhash64(docs["text"]) == dropped["text_hash"]), "left_anti")

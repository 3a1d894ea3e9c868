"""Convert reply trees into training conversations, one per selected root-to-leaf path.

Paths are found by pointer doubling with self-joins, so the number of passes is logarithmic in the
thread depth. These joins shuffle only ids and sums, and each pass reads only the previous pass's
output. The text of a normal-sized tree is shuffled once, to the task that formats its selected paths.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lotline.llm.chat_template import ChatTemplate
from lotline.operators.dedup import keep_first, top_n_per_group
from lotline.operators.joins import splittable_join, anti_join
from lotline.operators.lookups import Lookup
from lotline.operators.tables import union_all
from lotline.scratch import spool

# Maximum number of rows in a tree that is processed entirely by one task.
LARGE_TREE_MESSAGES = 1_000

_TREE_KEY = ["tree_id"]
_MESSAGE_KEY = ["tree_id", "message_id"]
_WALK_COLUMNS = ["message_id", "above", "length", "total"]
_BRANCH_COLUMNS = ["tree_id", "branch", "leaf_id", "score"]


def format_reply_trees(
    messages: DataFrame,
    branches: int = 1,
    template: ChatTemplate = ChatTemplate(),
    crowded_messages: int = LARGE_TREE_MESSAGES,
) -> DataFrame:
    """Format the top `branches` root-to-leaf paths of every tree.

    `messages` has `tree_id`, `message_id`, `parent_id`, `score`, `role` and `text`. Paths are ranked
    by mean message score, then by length, then by lowest leaf id. Returns `tree_id`, `branch` (the
    1-based rank), `leaf_id`, `score` and the columns of `ChatTemplate.render`. Trees can be any
    size, but each path must fit in one row. Trees with more than `crowded_messages` rows are
    distributed across tasks, which does not affect the result.

    A message whose parent is null or missing is a root. Messages with a null tree or message id are
    dropped, as are those whose ancestors form a cycle. Null scores default to 0, and null roles and
    texts to the empty string. Duplicate ids are resolved by keeping one row with the highest score.
    Other columns are ignored.
    """
    messages = messages.select(
        *_MESSAGE_KEY, "parent_id", "score", "role", "text"
    ).dropna(subset=_MESSAGE_KEY)
    replies = keep_first(
        messages.drop("role", "text"), _MESSAGE_KEY, [F.desc("score"), "parent_id"]
    )
    path_nodes = select_best_paths(replies, branches)
    tree_sizes = messages.groupBy(*_TREE_KEY).count()
    large_trees = Lookup(
        tree_sizes.filter(F.col("count") > crowded_messages).select(*_TREE_KEY)
    )
    if not large_trees.count:
        return template.render(
            _join_turns_by_tree(path_nodes, messages), _BRANCH_COLUMNS
        )

    join_inputs = spool(path_nodes)[0], messages
    small_tree_turns = _join_turns_by_tree(
        *(large_trees.joined_to(df, _TREE_KEY, "left_anti") for df in join_inputs)
    )
    large_tree_turns = _join_turns_by_message(
        *(large_trees.joined_to(df, _TREE_KEY, "left_semi") for df in join_inputs)
    )
    return template.render(small_tree_turns, _BRANCH_COLUMNS).unionByName(
        template.render(large_tree_turns, _BRANCH_COLUMNS)
    )


def _join_turns_by_tree(path_nodes: DataFrame, messages: DataFrame) -> DataFrame:
    """Join path nodes to their text, partitioning by tree so rendering needs no further shuffle."""
    path = F.sort_array(F.collect_list(F.struct("turn", "message_id")))["message_id"]
    paths = (
        path_nodes.repartition(*_TREE_KEY)
        .groupBy(*_BRANCH_COLUMNS)
        .agg(path.alias("path"))
    )
    return (
        _deduplicate_message_bodies(messages.repartition(*_TREE_KEY))
        .join(paths, _TREE_KEY)
        .withColumn("turn", F.array_position("path", F.col("message_id")) - 1)
        .filter(F.col("turn") >= 0)
    )


def _join_turns_by_message(path_nodes: DataFrame, messages: DataFrame) -> DataFrame:
    """Join path nodes to their text without partitioning by tree, keeping only selected messages."""
    return splittable_join(
        path_nodes, _deduplicate_message_bodies(messages), _MESSAGE_KEY
    )


def _deduplicate_message_bodies(messages: DataFrame) -> DataFrame:
    order_by = [F.desc("score"), "parent_id", "role", "text"]
    return keep_first(messages, _MESSAGE_KEY, order_by).drop("parent_id", "score")


def select_best_paths(replies: DataFrame, branches: int) -> DataFrame:
    """Return one row per message in each selected path: path columns, `message_id` and `turn`."""
    levels = _build_ancestor_walks(replies)
    parents = levels[0].select("tree_id", F.col("above").alias("message_id")).distinct()
    completed_walks = union_all(
        level.select(*_TREE_KEY, *_WALK_COLUMNS) for level in levels
    ).filter(F.isnull("above"))
    leaves = anti_join(completed_walks, parents, _MESSAGE_KEY).withColumn(
        "score", F.col("total") / F.col("length")
    )
    order_by = [F.desc("score"), F.desc("length"), "message_id"]
    path_nodes = (
        top_n_per_group(leaves, ["tree_id"], order_by, branches, "branch")
        .withColumns({"leaf_id": F.col("message_id"), "turn": F.col("length") - 1})
        .select(*_BRANCH_COLUMNS, "message_id", "turn")
    )
    # Each distance from the leaf has a unique binary expansion, so each ancestor is visited once.
    for power in reversed(range(len(levels) - 1)):
        current = F.struct("message_id", "turn")
        ancestor = F.struct(
            F.col("above").alias("message_id"), (F.col("turn") - 2**power).alias("turn")
        )
        path_nodes = (
            splittable_join(
                path_nodes,
                levels[power].select(*_MESSAGE_KEY, "above"),
                _MESSAGE_KEY,
                "left",
            )
            .select(*_BRANCH_COLUMNS, F.inline(F.array(current, ancestor)))
            .filter(F.col("turn") >= 0)
        )
    return path_nodes


def to_reply_chains(conversations: DataFrame) -> DataFrame:
    """Convert linear conversations (`conv_id`, `turn`, `role`, `text`) to single-branch trees.

    Every row becomes a message, including duplicates. Rows are ordered by turn, with nulls last and
    ties broken by role and text.
    """
    sort_fields = (
        field
        for name in ("turn", "role", "text")
        for field in (F.isnull(name).alias(f"no_{name}"), F.col(name))
    )
    # Ids are derived from the row count alone, so a plan that needs only ids can prune the text.
    chains = conversations.groupBy("conv_id").agg(
        F.count("*").cast("int").alias("turns"),
        F.sort_array(F.collect_list(F.struct(*sort_fields))).alias("said"),
    )
    message_id = F.col("message_id")
    return chains.withColumn(
        "message_id", F.explode(F.sequence(F.lit(1), "turns"))
    ).select(
        F.col("conv_id").alias("tree_id"),
        message_id,
        F.nullif(message_id - 1, F.lit(0)).alias("parent_id"),
        F.lit(0.0).alias("score"),
        *(
            F.element_at("said", message_id)[name].alias(name)
            for name in ("role", "text")
        ),
    )


def _build_ancestor_walks(replies: DataFrame) -> list[DataFrame]:
    """Build walks from every message towards its root, covering up to 2**k messages at level k.

    A walk records its `length`, its `total` score and the next ancestor (`above`), which is null
    once it reaches the root. Each level extends the unfinished walks of the previous level.

    A walk's next ancestor is always one that another walk pointed to at the previous level. A
    completed walk therefore stores its final segment as `ending`, so earlier levels are not reread.
    """
    walks = replies.select(
        *_MESSAGE_KEY,
        F.col("parent_id").cast(replies.schema["message_id"].dataType).alias("above"),
        F.lit(1).cast("long").alias("length"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"),
    )
    levels = []
    while True:
        observation = Observation()
        level, n_walks = spool(
            walks.observe(observation, F.count("above").alias("unfinished"))
        )
        levels.append(level)
        n_unfinished = observation.get["unfinished"] if n_walks else 0
        # If a join completes no walks, all remaining walks lead into cycles.
        if not n_unfinished or (n_unfinished == n_walks and len(levels) > 1):
            return levels

        segments = level.select(*_TREE_KEY, *_WALK_COLUMNS)
        if len(levels) > 1:
            final_segments = level.filter(F.isnotnull("ending")).select(
                *_TREE_KEY, "ending.*"
            )
            segments = segments.union(final_segments.distinct())
        walks = splittable_join(
            level.filter(F.isnotnull("above")),
            segments.select(*_MESSAGE_KEY, F.struct(*_WALK_COLUMNS)).toDF(
                "tree_id", "above", "onward"
            ),
            ["tree_id", "above"],
            "left",
        ).select(
            *_MESSAGE_KEY,
            "onward.above",
            (F.col("length") + F.coalesce("onward.length", F.lit(0))).alias("length"),
            (F.col("total") + F.coalesce("onward.total", F.lit(0))).alias("total"),
            F.when(F.isnull("onward.above"), F.col("onward")).alias("ending"),
        )

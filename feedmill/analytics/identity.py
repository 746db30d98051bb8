"""Identity resolution: find likely related accounts that erasure by exact id or email would miss."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from feedmill.functions import emails
from feedmill.operators import graph, keyed, similarity
from feedmill.sources.scratch import eager_checkpoint

# An email used by more ids than this is treated as a placeholder and does not imply a shared identity.
PLACEHOLDER_EMAIL_THRESHOLD = 10


def get_id_email_pairs(master: DataFrame, customer_records: DataFrame) -> DataFrame:
    """Return distinct ``id, address`` pairs for all known ids. ``address`` is null for masked or invalid emails."""
    master_emails = master.selectExpr("id", "IF(anonymized, NULL, email) AS email")
    address = when(emails.is_valid_email("email"), col("email")).alias("address")
    return eager_checkpoint(
        master_emails.union(customer_records.select("id", "email"))
        .select("id", address)
        .distinct()
    )


def cluster_ids_by_email(id_emails: DataFrame) -> DataFrame:
    """Group ids into connected components by shared email, using each component's smallest id as ``cluster_id``."""
    edges = _filter_linking_emails(id_emails).selectExpr(
        "id AS node", "first_user AS other"
    )
    components = graph.connected_components(edges).selectExpr("node AS id", "component")
    cluster_sizes = components.groupBy(expr("component AS cluster_id")).agg(
        expr("count(*) + 1 AS size")
    )
    cluster_assignments = (
        id_emails.select("id")
        .distinct()
        .join(components, "id", "left")
        .selectExpr("id", "coalesce(component, id) AS cluster_id")
    )
    return keyed.lookup(cluster_assignments, cluster_sizes, ["cluster_id"]).selectExpr(
        "id", "cluster_id", "coalesce(size, 1) AS cluster_size"
    )


def find_linked_accounts(id_emails: DataFrame, requests: DataFrame) -> DataFrame:
    """Find ids linked to an erasure requester by shared emails, with the nearest requester and the ``hops`` to it."""
    # A bipartite account-email graph avoids pairing up all accounts that share an email. One hop is two edges.
    account_node = "struct(true AS is_account, id AS name) AS node"
    edges = _filter_linking_emails(id_emails).selectExpr(
        account_node, "struct(false AS is_account, address AS name) AS other"
    )
    requesters = (
        id_emails.select("id")
        .distinct()
        .join(requests.selectExpr("id_key AS id").distinct(), "id", "left_semi")
    )
    return (
        graph.find_nearest_sources(edges, requesters.selectExpr(account_node))
        .filter("node.is_account")
        .selectExpr(
            "node.name AS id",
            "int(distance div 2) AS hops",
            "source.name AS requester_id",
        )
    )


def find_near_duplicates(master: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pair unmasked customers with the same name and emails within ``max_edits`` edits, ignoring case and padding."""
    customers = eager_checkpoint(
        master.filter("anonymized IS NOT TRUE")
        .selectExpr(
            "id",
            "struct(lower(trim(first_name)) AS given, lower(trim(last_name)) AS surname) AS family",
            "lower(trim(email)) AS text",
        )
        .filter("family.given != '' AND family.surname != '' AND text != ''")
    )
    email_counts = customers.groupBy("family", "text").agg(expr("count(*) AS accounts"))
    multi_email_names = email_counts.groupBy("family").count().filter("count > 1")
    candidates = keyed.lookup(email_counts, multi_email_names, ["family"], "left_semi")
    exact_matches = email_counts.filter("accounts > 1").selectExpr(
        "family", "text AS text_a", "text AS text_b", "0 AS distance"
    )

    pairs = similarity.find_similar_pairs(candidates, max_edits).unionByName(
        exact_matches
    )
    left_ids, right_ids = (
        customers.selectExpr("family", f"text AS text_{side}", f"id AS {side}")
        for side in "ab"
    )
    pairs_with_left_id = eager_checkpoint(
        keyed.tiled_join(eager_checkpoint(pairs), left_ids, ["family", "text_a"])
    )
    pairs = keyed.tiled_join(pairs_with_left_id, right_ids, ["family", "text_b"])
    return pairs.filter("distance > 0 OR a < b").selectExpr(
        "least(a, b) AS id_a", "greatest(a, b) AS id_b", "distance"
    )


def _filter_linking_emails(id_emails: DataFrame) -> DataFrame:
    """Keep the pairs with a shared, non-placeholder email, adding the email's smallest id as ``first_user``."""
    shared_emails = (
        id_emails.groupBy("address")
        .agg(expr("count(*) AS users"), expr("min(id) AS first_user"))
        .filter(f"users BETWEEN 2 AND {PLACEHOLDER_EMAIL_THRESHOLD}")
    )
    return keyed.lookup(id_emails, shared_emails, ["address"], "inner")

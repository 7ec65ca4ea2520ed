WITH counted(table_name, row_count, distinct_ids, filled) AS (
    SELECT 'region', count(*), count(DISTINCT r_regionkey), [unpack(count(COLUMNS(*)))] FROM region
    UNION ALL SELECT 'nation', count(*), count(DISTINCT n_nationkey), [unpack(count(COLUMNS(*)))] FROM nation
    UNION ALL SELECT 'customer', count(*), count(DISTINCT c_custkey), [unpack(count(COLUMNS(*)))] FROM customer
    UNION ALL SELECT 'supplier', count(*), count(DISTINCT s_suppkey), [unpack(count(COLUMNS(*)))] FROM supplier
    UNION ALL SELECT 'part', count(*), count(DISTINCT p_partkey), [unpack(count(COLUMNS(*)))] FROM part
    UNION ALL SELECT 'orders', count(*), count(DISTINCT o_orderkey), [unpack(count(COLUMNS(*)))] FROM orders
    UNION ALL SELECT 'lineitem', count(*), count(DISTINCT l_orderkey), [unpack(count(COLUMNS(*)))] FROM lineitem
    UNION ALL SELECT 'events', count(*), count(DISTINCT event_id), [unpack(count(COLUMNS(*)))] FROM events
    UNION ALL SELECT 'documents', count(*), count(DISTINCT doc_id), [unpack(count(COLUMNS(*)))] FROM documents
    UNION ALL SELECT 'embeddings', count(*), count(DISTINCT vec_id), [unpack(count(COLUMNS(*)))] FROM embeddings
    UNION ALL SELECT 'pages', count(*), count(DISTINCT page_id), [unpack(count(COLUMNS(*)))] FROM pages
    UNION ALL SELECT 'benchmark', count(*), count(DISTINCT item_id), [unpack(count(COLUMNS(*)))] FROM benchmark
    UNION ALL SELECT 'labels', count(*), count(DISTINCT doc_id), [unpack(count(COLUMNS(*)))] FROM labels
    UNION ALL SELECT 'conversations', count(*), count(DISTINCT conv_id), [unpack(count(COLUMNS(*)))] FROM conversations
)
SELECT table_name, if(row_count > 0, 'written', 'skipped_empty') AS status, row_count, distinct_ids,
       (row_count * len(filled) - list_sum(filled))::BIGINT AS null_cells,
       if(row_count > 0, 'bronze/shared/' || table_name || '/year=2026/month=03/day=02/', NULL) AS folder
FROM counted

"""DataFrame operators: joins, ranking, pruning, reshaping, scenario handling and reports."""

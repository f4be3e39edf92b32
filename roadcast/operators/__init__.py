"""DataFrame operators: cleaning, statistics, ordering, scaling, splitting, evaluation, graphs."""

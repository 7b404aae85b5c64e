"""DataFrame-to-DataFrame operators: manifest checks, cleaning, merge, statistics, reports."""

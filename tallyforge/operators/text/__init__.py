"""Text corpus operators: term statistics, sentiment classifiers and topics. Documents are never truncated."""

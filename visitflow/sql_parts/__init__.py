"""Common table expressions that expected results share."""

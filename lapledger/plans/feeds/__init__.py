"""Transform the four feeds into dimensions and one record per meeting with two ranked lists."""

"""The season load: transform result files and code files into coded fact and dimension tables."""

"""Raw sources, lake tables by path and the landing-line parser."""

"""Machine learning jobs that produce scores, segments and suggestions for people to act on."""

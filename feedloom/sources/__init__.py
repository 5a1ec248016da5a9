"""Inputs: the download site's probe log, submitted load requests and the
monthly trip files themselves."""

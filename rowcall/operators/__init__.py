"""The two call operators and the reply-reading operators."""

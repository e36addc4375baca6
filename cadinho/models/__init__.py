"""MLlib models that help to prioritise audits and compare recipients."""

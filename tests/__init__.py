"""All people, documents, cards and files in these tests are synthetic."""

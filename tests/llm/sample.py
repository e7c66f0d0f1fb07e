"""A made-up sentence for tests."""

TEXT = "a river runs past the old mill and the people of the town walk along it on quiet evenings "

from linkflow.cli import main

main()
